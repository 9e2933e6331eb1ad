"""Leave-one-out evaluation of the recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.analytics.recommender import Recommender
from batchlens.operators.joins import lookup_join
from batchlens.operators.ordering import running_totals
from batchlens.sources.scratch import materialize

_USER_ITEM_KEY = ["user_id", "item_id"]


def holdout_hit_rate(ratings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return ``(method, users, hits, hit_rate, mrr)`` for the recommender and popularity baseline.

    Holds out the latest item of each user with two or more items. Null timestamps sort as oldest.
    """
    agg_exprs = F.max("rating").alias("rating"), F.max("rated_epoch").alias("at")
    pairs = materialize(ratings.groupBy(*_USER_ITEM_KEY).agg(*agg_exprs)).frame
    latest_item = F.max(F.struct("at", "item_id"))["item_id"].alias("item_id")
    holdout = materialize(
        pairs.groupBy("user_id")
        .agg(latest_item, F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    train = materialize(
        pairs.join(holdout.frame, _USER_ITEM_KEY, "left_anti").drop("at")
    )

    by_cooccurrence = holdout.frame.join(
        Recommender(train).ranked(top_n), _USER_ITEM_KEY, "left"
    )
    by_popularity = _popularity_ranks(holdout.frame, train.frame)
    top_n_rank = f"if(rank <= {top_n}, rank, NULL) AS rank"
    outcomes = by_cooccurrence.selectExpr(
        "'cooccurrence' AS method", "rank"
    ).unionByName(by_popularity.selectExpr("'popularity' AS method", top_n_rank))
    return outcomes.groupBy("method").agg(
        F.count("*").alias("users"),
        F.count("rank").alias("hits"),
        F.expr("count(rank) / count(*) AS hit_rate"),
        F.expr("avg(coalesce(1 / rank, 0D)) AS mrr"),
    )


def _popularity_ranks(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Return each held-out item's popularity ``rank`` for its user; null if no one else rated it.

    Avoids building per-user lists by taking the item's global rank and subtracting the number of
    higher-ranked items the user has already rated.
    """
    item_counts = train.groupBy("item_id").agg(F.count("*").alias("raters"))
    ranks = running_totals(item_counts, [F.desc("raters"), "item_id"], place=F.lit(1))
    ranked_holdout = lookup_join(holdout, ranks, ["item_id"], "left", load="raters")
    targets = materialize(ranked_holdout.selectExpr("user_id", "place AS target"))
    seen = lookup_join(
        lookup_join(train, targets, ["user_id"]), ranks, ["item_id"], load="raters"
    )
    return seen.groupBy("user_id", "target").agg(
        F.expr("target - count_if(place < target) AS rank")
    )
