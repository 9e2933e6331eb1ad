"""Replay historical data through a streaming query for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from batchlens.sources.scratch import allocate_scratch_folder


def replay(
    history_df: DataFrame,
    batch_number: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Stream ``history_df`` in ascending ``batch_number`` to the query from ``start_query``."""
    spark = history_df.sparkSession
    scratch_dir = allocate_scratch_folder(spark, "replay")
    staging_dir = scratch_dir / "waiting"
    source_dir = scratch_dir / "inbox"
    history_df.withColumn("batch", batch_number).write.partitionBy("batch").parquet(
        staging_dir.uri
    )
    batch_ids = [
        int(name.partition("=")[2]) for name in staging_dir.names() if "=" in name
    ]
    source_dir.make_folder()

    reader = spark.readStream.schema(history_df.schema).option(
        "recursiveFileLookup", True
    )
    query = start_query(reader.parquet(source_dir.uri))
    try:
        for batch_id in sorted(batch_ids):
            (staging_dir / f"batch={batch_id}").move_to(source_dir / str(batch_id))
            query.processAllAvailable()
    finally:
        query.stop()
    scratch_dir.remove()
