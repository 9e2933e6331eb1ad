"""Item-based collaborative filtering stages over valid ``(user_id, item_id, rating)`` rows.

A user's score for item ``j`` is the sum of ``n(i, j) * rating(i)`` over their rated items ``i``,
where ``n(i, j)`` is the number of users who rated both. Each stage can be run and persisted
independently. For end-to-end recommendations, :mod:`batchlens.analytics.recommender` is far more
efficient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import broadcast_expansion, packed_join, tiled_join
from batchlens.operators.lists import collect_sorted_lists
from batchlens.operators.pairs import all_pair_counts, can_broadcast_pairs
from batchlens.operators.ranking import top_k
from batchlens.sources.scratch import Snapshot, materialize


def user_vectors(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, rated_items)`` with a sorted array of ``(item_id, rating)`` per user."""
    vectors = collect_sorted_lists(ratings, "user_id", F.struct("item_id", "rating"))
    return vectors.toDF("user_id", "rated_items")


def vectors_to_ratings(vectors: DataFrame) -> DataFrame:
    """Explode :func:`user_vectors` output back into one row per rating."""
    return vectors.select("user_id", F.inline("rated_items"))


def item_ratings(ratings: DataFrame) -> DataFrame:
    """Select ``(item_id, user_id, rating)``, keeping one row per rating."""
    return ratings.select("item_id", "user_id", "rating")


def to_memberships(user_items: Snapshot) -> Snapshot:
    """Convert already distinct ``(user_id, item_id)`` pairs to ``(group, member)`` rows."""
    return user_items.select("user_id", "item_id").rename(
        user_id="group", item_id="member"
    )


def item_cooccurrence(ratings: DataFrame) -> DataFrame:
    """Count the users who rated each item pair, returning ``(item_id, other_id, n)``.

    The result is symmetric and includes the diagonal.
    """
    return count_cooccurrence(
        materialize(ratings.select("user_id", "item_id").distinct())
    )


def count_cooccurrence(user_items: Snapshot) -> DataFrame:
    """Compute :func:`item_cooccurrence` from rows already deduplicated by user and item."""
    return all_pair_counts(to_memberships(user_items)).toDF("item_id", "other_id", "n")


def partial_scores(
    cooccurrence: Snapshot, ratings: Snapshot, to_sum: bool = False
) -> DataFrame:
    """Return partial scores as ``(user_id, rated_id, item_id, partial)``.

    ``ratings`` must be unique by user and item.

    If the co-occurrence pairs can be broadcast, each user's rows stay in one task and are bounded
    by the number of pairs. Otherwise the join is keyed by item, with hot items spread over many
    tasks. In that case, set ``to_sum`` when the output will only be summed, so that rows are
    co-located by user before they are expanded.
    """
    item_pairs = cooccurrence.rename(item_id="rated_id", other_id="item_id")
    user_items = ratings.rename(item_id="rated_id")
    if can_broadcast_pairs(cooccurrence):
        joined = broadcast_expansion(
            user_items, item_pairs, ["rated_id"], together=["user_id"]
        )
    elif to_sum:
        joined = packed_join(
            user_items.frame, item_pairs.frame, ["rated_id"], together=["user_id"]
        )
    else:
        joined = tiled_join(user_items.frame, item_pairs.frame, ["rated_id"])
    return joined.selectExpr("user_id", "rated_id", "item_id", "n * rating AS partial")


def total_scores(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum partial scores into ``(user_id, item_id, score)``, including already rated items."""
    return partials.groupBy("user_id", "item_id").agg(
        F.sum("partial").alias("score"), *extra_aggs
    )


def exclude_seen(scores: DataFrame, ratings: DataFrame) -> DataFrame:
    """Drop scores for items the user has already rated."""
    join_keys = ["user_id", "item_id"]
    return scores.join(ratings.select(*join_keys).distinct(), join_keys, "left_anti")


def unseen_scores(partials: DataFrame) -> DataFrame:
    """Compute :func:`total_scores` for unrated items only.

    No anti join is needed, because every rated item has a partial with ``rated_id = item_id``.
    """
    is_seen = F.expr("bool_or(rated_id = item_id) AS is_seen")
    return total_scores(partials, is_seen).where("is_seen IS NOT TRUE").drop("is_seen")


def rank_scores(scores: DataFrame, top_n: int | None = None) -> DataFrame:
    """Add a per-user ``rank`` by descending score, then ascending item ID, and keep ``top_n``."""
    return top_k(scores, ["user_id"], [F.desc("score"), "item_id"], top_n)
