"""Top-n recommendations from an item-based nearest-neighbour model.

For each item, the model stores the items its raters are most likely to rate as well. Normalizing by
the item's rater count stops popular items from outweighing more informative niche items, and a
fixed number of neighbours keeps the model linear in the size of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.analytics.item_scores import (
    to_memberships,
    partial_scores,
    rank_scores,
    unseen_scores,
)
from batchlens.operators.joins import lookup_join
from batchlens.operators.ordering import expand_runs, running_totals
from batchlens.operators.pairs import PairCounts
from batchlens.operators.ranking import top_k
from batchlens.sources.scratch import Snapshot, materialize

DEFAULT_NEIGHBOURS = 50


def fit_item_neighbours(
    ratings: Snapshot, num_neighbours: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Return ``(item_id, other_id, chance)`` for each item and its nearest neighbours.

    ``chance`` is the fraction of the item's raters who also rated the neighbour. ``ratings`` must
    have one row per user-item pair. Every item is also its own neighbour.
    """
    memberships = to_memberships(ratings)
    rater_counts = materialize(
        memberships.frame.groupBy("member").agg(F.count("*").alias("raters"))
    )
    items = rater_counts.frame.selectExpr(
        "member", f"{num_neighbours} AS depth", "0 AS cost"
    )
    candidates = PairCounts.of(memberships).best_partners(items)
    nearest = top_k(candidates, ["member"], [F.desc("shared"), "other"], num_neighbours)
    self_pairs = rater_counts.frame.selectExpr(
        "member", "member AS other", "raters AS shared", "raters"
    )
    return (
        nearest.drop("rank")
        .join(rater_counts.frame, "member")
        .unionByName(self_pairs)
        .selectExpr(
            "member AS item_id", "other AS other_id", "shared / raters AS chance"
        )
    )


def top_items(
    ratings: DataFrame, top_n: int = 10, num_neighbours: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Return ``(user_id, rank, item_id, score)``: ``top_n`` unrated items per user, if available.

    The score is the sum of ``chance`` over the user's rated items. Users with too few candidates
    are backfilled with the most rated items, which get negative scores so that they rank last.
    """
    ratings = materialize(ratings.selectExpr("user_id", "item_id", "1D AS rating"))
    model = materialize(fit_item_neighbours(ratings, num_neighbours)).rename(chance="n")
    scores = unseen_scores(partial_scores(model, ratings, to_sum=True))
    recommendations = materialize(rank_scores(scores, top_n).drop("rank")).frame
    candidates = recommendations.unionByName(
        _popular_fallback_items(ratings.frame, recommendations, top_n)
    )
    return rank_scores(candidates, top_n).select("user_id", "rank", "item_id", "score")


def _popular_fallback_items(
    ratings: DataFrame, recommendations: DataFrame, top_n: int
) -> DataFrame:
    """Return popular unseen items to backfill users with fewer than ``top_n`` recommendations."""
    excluded = ratings.selectExpr(
        "user_id", "item_id", "false AS is_listed"
    ).unionByName(recommendations.selectExpr("user_id", "item_id", "true AS is_listed"))
    user_counts = excluded.groupBy("user_id").agg(
        F.count_if("is_listed").alias("listed"),
        F.expr(f"count_if(NOT is_listed) + {top_n} AS depth"),
    )
    fallback_users = materialize(user_counts.where(F.col("listed") < top_n))
    if not fallback_users.rows:
        return recommendations.limit(0)
    rater_counts = ratings.groupBy("item_id").agg(F.count("*").alias("raters"))
    popularity_ranks = running_totals(
        rater_counts, [F.desc("raters"), "item_id"], place=F.lit(1)
    )
    candidate_ranks = expand_runs(
        fallback_users.frame.withColumn("first", F.lit(1)), "first", "depth", "place"
    )
    return (
        lookup_join(candidate_ranks, popularity_ranks, ["place"])
        .join(excluded, ["user_id", "item_id"], "left_anti")
        .selectExpr("user_id", "item_id", "-1 / raters AS score")
    )
