"""Item and user affinity based on user-item interactions. Rating values are ignored."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import expanding_join, cluster_by_key, lookup_join
from batchlens.operators.pairs import PairCounts, count_shared_groups
from batchlens.operators.ranking import top_k
from batchlens.sources.scratch import Snapshot, materialize


def similar_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(item_id, rank, other_id, n, similarity)`` for each item's ``k`` most similar items.

    Uses Jaccard similarity: the ``n`` users who rated both, divided by those who rated either.
    """
    memberships = _materialize_memberships(ratings)
    item_counts = materialize(
        memberships.frame.groupBy("member").agg(F.count("*").alias("raters"))
    )
    items = item_counts.frame.selectExpr("member", f"{k} AS depth", "raters AS cost")
    items_per_user = memberships.rows / max(memberships.metrics["users"], 1)
    pairs = PairCounts.of(memberships).best_partners(items)
    for key, count_col in (("member", "raters"), ("other", "others")):
        fanout = f"least({count_col} * {items_per_user}D, {item_counts.rows})"
        pairs = lookup_join(
            pairs, item_counts.rename(member=key, raters=count_col), [key], load=fanout
        )
    scored = pairs.withColumn(
        "similarity", F.expr("shared / (raters + others - shared)")
    )
    return top_k(scored, ["member"], [F.desc("similarity"), "other"], k).selectExpr(
        "member AS item_id", "rank", "other AS other_id", "shared AS n", "similarity"
    )


def association_rules(
    ratings: DataFrame,
    min_support: float = 0.01,
    min_users: int = 3,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules of the form ``{first_id, second_id} -> then_id``.

    Returns ``(first_id, second_id, then_id, users, confidence, lift)``. A triple is frequent if it
    was rated by at least ``min_users`` users and a ``min_support`` fraction of all users. Its items
    and pairs must then be frequent too, so infrequent ones are pruned first, as in Apriori.
    """
    memberships = _materialize_memberships(ratings).frame
    total_users = memberships.select("group").distinct().count()
    min_count = max(min_users, math.ceil(Fraction(str(min_support)) * total_users))

    item_counts = memberships.groupBy("member").agg(F.count("*").alias("raters"))
    items = materialize(item_counts.where(F.col("raters") >= min_count))
    baskets = materialize(lookup_join(memberships, items, ["member"], "left_semi"))
    pairs = materialize(
        count_shared_groups(baskets).where(F.col("shared") >= min_count)
    )
    triples = _count_triples(baskets, pairs).where(F.col("users") >= min_count)

    rules = triples.selectExpr(
        "users", "stack(3, a, b, c, a, c, b, b, c, a) AS (member, other, then_id)"
    )
    with_pairs = lookup_join(rules, pairs, ["member", "other"], load=items.rows)
    return (
        lookup_join(
            with_pairs, items.rename(member="then_id"), ["then_id"], load=pairs.rows
        )
        .withColumn("confidence", F.expr("users / shared"))
        .where(F.col("confidence") >= min_confidence)
        .selectExpr(
            "member AS first_id",
            "other AS second_id",
            "then_id",
            "users",
            "confidence",
            f"confidence / (raters / {max(total_users, 1)}) AS lift",
        )
    )


def similar_users(
    ratings: DataFrame,
    threshold: float = 0.6,
    min_items: int = 5,
    recall: float = 0.995,
    band_size: int = 5,
) -> DataFrame:
    """Return ``(user_id, other_user_id, similarity)`` where Jaccard similarity >= ``threshold``.

    MinHash LSH generates candidate pairs, which are then scored exactly. A pair at the threshold
    is found with probability ``recall``, and more similar pairs with higher probability. A larger
    ``band_size`` yields fewer false-positive candidates but needs more bands for the same recall.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    user_items = materialize(ratings.select("user_id", "item_id").distinct())
    num_bands = math.ceil(math.log1p(-recall) / math.log1p(-(threshold**band_size)))
    buckets = materialize(
        _build_lsh_buckets(user_items, min_items, num_bands, band_size)
    )
    other_buckets = buckets.rename(
        user_id="other_user_id",
        size="other_size",
        bits="other_bits",
        digest="other_digest",
    )
    # The number of differing bits is a lower bound on the number of differing items.
    # Identical item sets collide in every band, so only their band 0 match is kept.
    diff_lower_bound = "greatest(bit_count(bits ^ other_bits), abs(size - other_size))"
    max_allowed_diff = (
        f"(size + other_size) * {(1 - threshold) / (1 + threshold)}D + 1e-6"
    )
    candidates = materialize(
        expanding_join(buckets, other_buckets, ["band", "bucket"], ["user_id"])
        .where("user_id < other_user_id AND (band = 0 OR digest <> other_digest)")
        .where(f"{diff_lower_bound} <= {max_allowed_diff}")
        .selectExpr("user_id", "other_user_id", "size + other_size AS sizes")
        .distinct()
    )
    return (
        expanding_join(candidates, user_items, ["user_id"], ["user_id"])
        .join(
            user_items.frame.toDF("other_user_id", "item_id"),
            ["other_user_id", "item_id"],
        )
        .groupBy("user_id", "other_user_id", "sizes")
        .agg(F.expr("count(*) / (sizes - count(*)) AS similarity"))
        .where(F.col("similarity") >= threshold)
        .drop("sizes")
    )


def _materialize_memberships(ratings: DataFrame) -> Snapshot:
    memberships = ratings.selectExpr(
        "user_id AS `group`", "item_id AS member"
    ).distinct()
    return materialize(memberships, users=F.approx_count_distinct("group"))


def _count_triples(baskets: Snapshot, pairs: Snapshot) -> DataFrame:
    """Return ``(a, b, c, users)`` for ``a < b < c`` with frequent ``(a, b)`` and ``(a, c)``."""
    joined = expanding_join(
        baskets, baskets.rename(member="other"), ["group"], ["group", "member"]
    )
    ordered = joined.where("member < other")
    frequent = lookup_join(
        ordered, pairs, ["member", "other"], "left_semi", load="shared"
    )
    user_pairs = materialize(frequent).rename(member="a", other="b")
    return (
        expanding_join(user_pairs, user_pairs.rename(b="c"), ["group", "a"], ["a", "b"])
        .where("b < c")
        .groupBy("a", "b", "c")
        .agg(F.count("*").alias("users"))
    )


def _build_lsh_buckets(
    user_items: Snapshot, min_items: int, num_bands: int, band_size: int
) -> DataFrame:
    """Compute each user's MinHash signature and hash it into one ``bucket`` per ``band``.

    Each row also includes the ``size``, ``bits`` and ``digest`` of the user's item set.
    """
    minhashes = [
        f"min(xxhash64(item_id, {seed}))" for seed in range(num_bands * band_size)
    ]
    buckets = ", ".join(
        f"xxhash64({', '.join(minhashes[i::num_bands])})" for i in range(num_bands)
    )
    return (
        cluster_by_key(user_items.frame, ["user_id"])
        .groupBy("user_id")
        .agg(
            F.expr(f"array({buckets}) AS buckets"),
            F.expr("count(*) AS size"),
            F.expr("bit_xor(shiftleft(1L, pmod(hash(item_id), 64))) AS bits"),
            F.expr("bit_xor(xxhash64(item_id)) AS digest"),
        )
        .where(F.col("size") >= min_items)
        .selectExpr(
            "user_id", "size", "bits", "digest", "posexplode(buckets) AS (band, bucket)"
        )
    )
