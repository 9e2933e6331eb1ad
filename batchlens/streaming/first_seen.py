"""Streaming deduplication that emits only the first occurrence of each line."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from batchlens.session import setting
from batchlens.streaming.runner import CONTINUOUSLY, with_checkpoint_and_trigger

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_SCHEMA = "line string"


def append_new_lines(
    stream: DataFrame, path: str, every: str | None = CONTINUOUSLY
) -> StreamingQuery:
    """Deduplicate lines across micro-batches and append them to the table under ``path``.

    Seen lines are retained indefinitely in Spark's state store, which is off-heap RocksDB unless
    the session configures another provider. Streaming deduplication shuffles all duplicates of a
    line to one task, so each Arrow batch is deduplicated first to reduce skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"line": batch["line"].unique()})

    new_lines = (
        stream.select("line").mapInArrow(deduplicate_batches, _SCHEMA).dropDuplicates()
    )
    writer = with_checkpoint_and_trigger(new_lines.writeStream, path, every)
    spark = stream.sparkSession
    with setting(
        spark,
        STATE_STORE_PROVIDER_KEY,
        spark.conf.get(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER),
    ):
        return writer.format("parquet").start(f"{path}/lines")


def read_new_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines written so far by :func:`append_new_lines`."""
    return spark.read.schema(_SCHEMA).parquet(f"{path}/lines")
