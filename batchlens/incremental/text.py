"""Running word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.analytics.text import word_count
from batchlens.incremental.store import Store
from batchlens.sources.batch_table import DEFAULT_BUCKETS, BatchTable


class WordCounts(Store):
    """Cumulative word counts across all text lines loaded so far."""

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self.path = path
        self.result = BatchTable.hashed(
            spark,
            f"{path}/counts",
            "word string, n bigint",
            "word",
            buckets,
            {"n": "sum(n)"},
        )

    def load(self, batch_id: str, batch: DataFrame) -> None:
        self.result.append(batch_id, word_count(batch))
