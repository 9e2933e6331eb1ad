"""Rating tables updated incrementally from batches of new, changed and late-arriving ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.incremental.store import Store
from batchlens.operators.joins import expanding_join, lookup_join
from batchlens.operators.projection import both_ways
from batchlens.records.ratings import filter_valid_ratings
from batchlens.sources.batch_table import DEFAULT_BUCKETS, BatchTable
from batchlens.sources.scratch import materialize, snapshot_stored_table
from batchlens.sources.tables import SCHEMAS


class LatestRatings(Store):
    """The latest rating per user and item, with timestamp ties broken by the highest rating."""

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self.path = path
        merge_exprs = {
            "rating": "max(struct(rated_epoch, rating)).rating",
            "rated_epoch": "max(rated_epoch)",
        }
        self.result = BatchTable.hashed(
            spark,
            f"{path}/ratings",
            SCHEMAS["ratings"],
            "user_id",
            buckets,
            merge_exprs,
        )

    def load(self, batch_id: str, batch: DataFrame) -> None:
        self.result.append(batch_id, filter_valid_ratings(batch))


class CooccurrenceCounts(Store):
    """The number of users who rated each item pair. Each batch generates only new pairs."""

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self.path = path
        self._rated = BatchTable.hashed(
            spark, f"{path}/rated", "user_id bigint, item_id bigint", "user_id", buckets
        )
        schema = "item_id bigint, other_id bigint, n bigint"
        self.result = BatchTable.hashed(
            spark, f"{path}/counts", schema, "item_id", buckets, {"n": "sum(n)"}
        )

    def load(self, batch_id: str, batch: DataFrame) -> None:
        if self.result.has(batch_id):
            return
        self._rated.append_new(batch_id, filter_valid_ratings(batch))
        new_items = self._rated.read_written_by(batch_id)
        stored_items = self._rated.read_before(
            batch_id, self._rated.changed_by(batch_id)
        )
        affected_users = materialize(new_items.select("user_id").distinct())
        prior_items = lookup_join(
            stored_items.where(self._rated.near(affected_users.frame)),
            affected_users,
            ["user_id"],
            "left_semi",
        )
        user_items = prior_items.selectExpr(
            "user_id", "item_id AS other_id", "true AS is_old"
        ).unionByName(
            new_items.selectExpr("user_id", "item_id AS other_id", "false AS is_old")
        )
        user_histories = materialize(user_items)
        count_deltas = (
            expanding_join(
                snapshot_stored_table(new_items),
                user_histories,
                ["user_id"],
                ["item_id"],
            )
            .where("is_old OR item_id <= other_id")
            .groupBy("item_id", "other_id")
            .agg(F.count("*").alias("n"))
        )
        self.result.append(batch_id, both_ways(count_deltas, "item_id", "other_id"))
        affected_users.discard()
        user_histories.discard()
