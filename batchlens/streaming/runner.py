"""Helpers for starting the streaming queries that load incremental stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from batchlens.incremental.store import Store
from batchlens.sources.text import normalize_text_source

# Trigger intervals: poll for new files continuously, or process the available files and stop.
CONTINUOUSLY = "0 seconds"
ONCE = None


def read_line_stream(
    spark: SparkSession, source_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream ``(file_name, arrived_at, line)`` rows, up to ``max_files`` files per micro-batch."""
    # By default Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return normalize_text_source(reader.text(source_dir))


def keep_current(
    store: Store, stream: DataFrame, every: str | None = CONTINUOUSLY
) -> StreamingQuery:
    """Load each micro-batch of a stream into a store exactly once.

    On restart, Spark replays the unfinished batch with the same id and rows, and the store skips
    what it has already committed. The checkpoint is kept in the store's directory because neither
    is valid without the other.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: store.load(f"stream-{batch_id}", batch_df)
    )
    return with_checkpoint_and_trigger(writer, store.path, every).start()


def with_checkpoint_and_trigger(
    writer: DataStreamWriter, path: str, every: str | None
) -> DataStreamWriter:
    """Set the writer's trigger and a checkpoint location under ``path``."""
    writer = writer.option("checkpointLocation", f"{path}/progress")
    if every is ONCE:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=every)
