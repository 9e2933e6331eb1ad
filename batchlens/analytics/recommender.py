"""Exact top-n recommendations without scoring every item for every user, or storing every pair.

An item rated by a third of all users co-occurs with the whole catalogue, so summing all products of
ratings and counts would cost O(users * items). For large inputs, only each item's *head* is kept:
its top neighbours by co-occurrence count. The last count kept bounds the contribution of the
truncated neighbours, which for most users proves that the top items are in a small candidate set.
The few counts those candidates still lack are read from deeper in the heads, or computed on demand
from the items' raters. Unresolved users are retried with more neighbours, and any that remain fall
back to full scoring. Nothing is approximated.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from batchlens.analytics import score_bounds
from batchlens.analytics.item_scores import (
    to_memberships,
    partial_scores,
    rank_scores,
    total_scores,
    unseen_scores,
)
from batchlens.operators.joins import expanding_join, lookup_join
from batchlens.operators.pairs import PairCounts, can_broadcast_pairs
from batchlens.operators.ranking import top_k
from batchlens.operators.sets import union_all
from batchlens.records.ratings import get_max_ratings
from batchlens.session import cores
from batchlens.sources.scratch import Snapshot, union_snapshots, materialize

# Pickle the task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(score_bounds)

# Number of neighbours per item used in the first and second pruning passes.
HEAD_PARTNERS = (128, 400)

# Up to this many products are summed directly, without pruning.
DIRECT_PRODUCTS = 60_000_000

# Target number of products of ratings and neighbour counts per task.
PRODUCTS_PER_TASK = 5_000_000

# Users with more rated items than this are fully scored across many tasks, because their items'
# heads would overload a single task.
MOST_BOUNDED_ITEMS = 2_000

_REASON = "min(struct(-term, rated_id, term)) AS reason"


def recommend(ratings: DataFrame, top_n: int | None = None) -> DataFrame:
    """Return ``(user_id, item_id, score, rank)`` of each user's ``top_n`` unrated items, or all."""
    return Recommender.of(ratings).ranked(top_n)


class Recommender:
    """Item co-occurrence recommender over ratings that are unique per user and item."""

    def __init__(self, ratings: Snapshot, counts: PairCounts | None = None) -> None:
        self._rated = ratings
        self._counts = counts or PairCounts.of(to_memberships(ratings))

    @classmethod
    def of(cls, ratings: DataFrame) -> Recommender:
        """Build from valid ratings, deduplicating to the highest rating per user and item."""
        return cls(
            materialize(
                get_max_ratings(ratings), items=F.approx_count_distinct("item_id")
            )
        )

    @classmethod
    def from_stored(cls, ratings: Snapshot, cooccurrence: Snapshot) -> Recommender:
        """Build from the ratings and co-occurrence counts materialized by earlier stages."""
        pairs = cooccurrence.rename(item_id="member", other_id="other", n="shared")
        return cls(ratings, PairCounts(pairs))

    def ranked(self, top_n: int | None = None) -> DataFrame:
        """Return ``(user_id, item_id, score, rank)`` for each user's ``top_n`` unrated items.

        If ``top_n`` is None, all scored items are returned.
        """
        candidates, pending = self._narrowed(top_n)
        scores = [self._completed(candidates).drop("reason")] if candidates else []
        if pending.rows or not candidates:
            scores.append(self._all_scores(pending))
        return rank_scores(union_all(scores), top_n)

    def explained(self, top_n: int = 3) -> DataFrame:
        """Return the top items, each with the rated item that contributed most, and how much.

        Candidates already carry their reason, so terms are only looked up again for users who
        fall back to full scoring.
        """
        output_cols = ["user_id", "rank", "item_id", "score"]
        candidates, pending = self._narrowed(top_n)
        results = (
            [rank_scores(self._completed(candidates), top_n)] if candidates else []
        )
        if pending.rows or not candidates:
            ranked = materialize(rank_scores(self._all_scores(pending), top_n))
            results.append(
                self._terms(ranked, pending).groupBy(*output_cols).agg(F.expr(_REASON))
            )
        reason_exprs = "reason.rated_id AS because_id", "reason.term AS partial"
        return union_all(results).selectExpr(*output_cols, *reason_exprs)

    def _narrowed(self, top_n: int | None) -> tuple[Snapshot | None, Snapshot]:
        """Return candidates for users resolved by score bounds, and all other users' ratings."""
        head_sizes = [head for head in HEAD_PARTNERS if top_n and top_n < head]
        if not (head_sizes and self._rated.rows and self._is_worth_bounding()):
            return None, self._rated
        rating_counts = self._rated.frame.groupBy("user_id").count()
        heavy_users = materialize(
            rating_counts.where(F.col("count") > MOST_BOUNDED_ITEMS)
        )
        pending, results = self._rated, []
        if heavy_users.rows:
            pending = _filter_ratings_by_user(self._rated, heavy_users, "left_anti")
        for head in head_sizes:
            results.append(materialize(self._contenders(pending, top_n, head)))
            unresolved = (
                results[-1]
                .frame.where("item_id IS NULL")
                .selectExpr("user_id", "1 AS count")
            )
            pending = _filter_ratings_by_user(
                pending, materialize(unresolved), "left_semi"
            )
            if not pending.rows:
                break
        if heavy_users.rows:
            pending = union_snapshots(
                [
                    pending,
                    _filter_ratings_by_user(self._rated, heavy_users, "left_semi"),
                ]
            )
        return union_snapshots(results), pending

    def _is_worth_bounding(self) -> bool:
        """Check whether there may be enough products to justify pruning. Requires integer ids."""
        id_types = (
            self._rated.frame.schema[name].dataType for name in ("user_id", "item_id")
        )
        has_integer_ids = all(isinstance(id_type, IntegralType) for id_type in id_types)
        return (
            has_integer_ids
            and self._rated.rows * self._catalogue_size > DIRECT_PRODUCTS
        )

    @cached_property
    def _catalogue_size(self) -> int:
        item_count = self._rated.frame.agg(F.approx_count_distinct("item_id"))
        return self._rated.metrics.get("items") or item_count.first()[0]

    def _all_scores(self, ratings: Snapshot) -> DataFrame:
        """Score every unrated candidate, without pruning.

        A hub (a user who rated thousands of items) adds the same amount to a user's score for each
        of those items: the sum of the user's ratings among them. That part needs no item pairs.
        """
        if ratings is self._rated:
            pairs = self._counts.listed
        else:
            items = ratings.frame.selectExpr("item_id AS member").distinct()
            pairs = materialize(self._counts.listed_for(materialize(items)))
        cooccurrence = pairs.rename(member="item_id", other="other_id", shared="n")
        partials = partial_scores(cooccurrence, ratings, to_sum=True)
        if self._counts.in_hubs is None:
            return unseen_scores(partials)
        hub_items = self._counts.in_hubs.rename(member="item_id")
        overlaps = lookup_join(ratings.frame, hub_items, ["item_id"]).groupBy(
            "user_id", "hub"
        )
        weights = materialize(overlaps.agg(F.sum("rating").alias("partial")))
        hub_partials = expanding_join(
            weights, hub_items, ["hub"], ["user_id"]
        ).selectExpr("user_id", "NULL AS rated_id", "item_id", "partial")
        seen = ratings.frame.selectExpr(
            "user_id", "item_id AS rated_id", "item_id", "0D AS partial"
        )
        return unseen_scores(partials.unionByName(hub_partials).unionByName(seen))

    def _terms(self, top_items: Snapshot, ratings: Snapshot) -> DataFrame:
        """Join each ``(user_id, item_id)`` to every ``rated_id`` that contributes a ``term``."""
        rated = ratings.rename(item_id="member")
        pairs = expanding_join(
            top_items.rename(item_id="other"), rated, ["user_id"], ["user_id"]
        )
        return _to_score_terms(self._counts.add_to(pairs).where("shared > 0"))

    def _completed(self, candidates: Snapshot) -> DataFrame:
        """Return the candidates' exact scores and reasons, adding the terms omitted by pruning."""
        resolved = candidates.frame.where("item_id IS NOT NULL")
        missing = resolved.select(
            "user_id", F.col("item_id").alias("other"), F.inline("missing")
        )
        filled = _to_score_terms(
            self._with_counts(missing.withColumnRenamed("rated_id", "member"))
        )
        term_cols = "user_id", "item_id", "rated_id", "term"
        known = resolved.selectExpr(*term_cols, "known AS partial")
        partials = known.union(filled.selectExpr(*term_cols, "term AS partial"))
        return total_scores(partials, F.expr(_REASON))

    def _with_counts(self, pairs: DataFrame) -> DataFrame:
        """Keep rows whose ``member`` and ``other`` share raters, adding the count as ``shared``.

        A stored head resolves the pairs it lists, or all of its item's pairs if it is not
        truncated. Rater lists are intersected only for the remaining pairs.
        """
        pair_keys = pairs.select("member", "other").distinct()
        count_expr = f"""coalesce(get(counts, int(array_position(partners, other)) - 1),
                               if(size(partners) < {max(HEAD_PARTNERS)}, 0, NULL)) AS shared"""
        joined = lookup_join(
            pair_keys, self._heads.rename(rated_id="member"), ["member"]
        )
        lookup = materialize(
            joined.selectExpr("member", "other", count_expr), settled=F.count("shared")
        )
        counts = lookup.frame
        if lookup.metrics["settled"] < lookup.rows:
            unresolved = counts.where("shared IS NULL").drop("shared")
            counts = counts.unionByName(self._counts.add_to(unresolved))
        return lookup_join(
            pairs, materialize(counts.where("shared > 0")), ["member", "other"]
        )

    @cached_property
    def _heads(self) -> Snapshot:
        """``(rated_id, partners, counts)`` by descending count, up to the largest head size."""
        depth = max(HEAD_PARTNERS)
        items = self._rated.frame.selectExpr(
            "item_id AS member", f"{depth} AS depth", "0 AS cost"
        )
        neighbours = self._counts.best_partners(items.distinct())
        ranked = top_k(neighbours, ["member"], [F.desc("shared"), "other"], depth)
        sorted_head = F.sort_array(F.collect_list(F.struct("rank", "other", "shared")))
        heads = ranked.groupBy(F.col("member").alias("rated_id")).agg(
            sorted_head.alias("head")
        )
        array_exprs = (
            "CAST(head.other AS array<bigint>) AS partners",
            "head.shared AS counts",
        )
        return materialize(
            heads.selectExpr("bigint(rated_id) AS rated_id", *array_exprs)
        )

    def _contenders(self, ratings: Snapshot, top_n: int, head: int) -> DataFrame:
        """Run :func:`score_bounds.contenders` on the top ``head`` neighbours of each rated item.

        Each head is joined as one row and expanded in its user's task, so products never shuffle.
        """
        rated = ratings.frame.selectExpr(
            "user_id", "bigint(item_id) AS rated_id", "double(rating)"
        )
        items = (
            rated.groupBy("rated_id")
            .count()
            .join(self._heads.frame, "rated_id", "left")
        )
        heads = materialize(
            items.selectExpr(
                "rated_id",
                "count",
                f"slice(nvl(partners, array()), 1, {head}) AS partners",
                f"slice(nvl(counts, array()), 1, {head}) AS counts",
                f"nvl(get(counts, {head - 1}), 0) AS cut",
                f"nvl(get(partners, {head - 1}), 0) AS cut_id",
            )
        )
        num_partitions = max(
            cores(rated.sparkSession), ratings.rows * head // PRODUCTS_PER_TASK
        )
        if can_broadcast_pairs(heads):
            # Spark eliminates a sort below a join, so collect each user's rows into one array.
            rating_list = F.sort_array(
                F.collect_list(F.struct("rated_id", "rating"))
            ).alias("ratings")
            by_user = (
                rated.repartition(num_partitions, "user_id")
                .groupBy("user_id")
                .agg(rating_list)
            )
            joined = by_user.select("user_id", F.inline("ratings"))
            joined = joined.join(F.broadcast(heads.frame), "rated_id")
        else:
            joined = lookup_join(rated, heads, ["rated_id"], load="count").repartition(
                num_partitions, "user_id"
            )
            joined = joined.sortWithinPartitions("user_id", "rated_id")
        return joined.mapInArrow(
            partial(score_bounds.contenders, top_n), score_bounds.CONTENDERS
        )


def _filter_ratings_by_user(ratings: Snapshot, users: Snapshot, how: str) -> Snapshot:
    """Filter ratings with a semi or anti join against the ``(user_id, count)`` rows of users."""
    return materialize(lookup_join(ratings.frame, users, ["user_id"], how, "count"))


def _to_score_terms(pair_counts: DataFrame) -> DataFrame:
    renamed = pair_counts.withColumnsRenamed({"member": "rated_id", "other": "item_id"})
    return renamed.withColumn("term", F.expr("shared * rating"))
