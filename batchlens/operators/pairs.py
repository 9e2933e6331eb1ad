"""Co-occurrence counts for pairs of members, computed from distinct ``(group, member)`` rows."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import (
    broadcast_expansion,
    can_broadcast,
    expanding_join,
    lookup_join,
    tiled_pairs,
)
from batchlens.operators.ordering import join_top_entries
from batchlens.operators.projection import both_ways
from batchlens.operators.ranking import top_k
from batchlens.sources.scratch import Snapshot, materialize, materialize_if_expensive

# Groups with more members than this are hubs, whose pairs are not enumerated.
HUB_MEMBERS = 2_000

# Groups with more members than this are deduplicated by member set before generating pairs.
FOLDED_MEMBERS = 256

# Broadcast threshold for the measured size of a pair table. It is set high because broadcasting
# avoids shuffling the other side, which has tens to hundreds of rows per membership.
BROADCAST_PAIRS_BYTES = 160 * 2**20

_PAIR = ["member", "other"]
_WEIGHT = "nvl(weight, 1)"


def can_broadcast_pairs(pairs: Snapshot) -> bool:
    return pairs.bytes <= BROADCAST_PAIRS_BYTES


def count_shared_groups(
    memberships: Snapshot, include_self_pairs: bool = False, weight: str = "1L"
) -> DataFrame:
    """Return ``(member, other, shared)`` for each pair ``member < other`` that shares a group.

    With ``include_self_pairs``, members are also paired with themselves. ``weight`` is a SQL
    expression for the number of groups each group represents. Large groups are distributed across
    tasks, and pairs are counted map-side. Use :class:`PairCounts` if only some pairs are needed.
    """
    if can_broadcast(memberships):
        other_members = memberships.select("group", "member").rename(member="other")
        pairs = broadcast_expansion(memberships, other_members, ["group"], ["member"])
    else:
        pairs = tiled_pairs(memberships.frame, ["group"], "member", "other")
    return (
        pairs.where("member <= other" if include_self_pairs else "member < other")
        .groupBy("member", "other")
        .agg(F.expr(f"sum({weight}) AS shared"))
    )


def all_pair_counts(memberships: Snapshot, weight: str = "1L") -> DataFrame:
    """Return :func:`count_shared_groups` for both directions of each pair, including self-pairs."""
    return both_ways(count_shared_groups(memberships, True, weight), "member", "other")


class PairCounts:
    """Exact co-occurrence counts that never enumerate a hub's pairs, for any number of hubs.

    A hub with a million members has a trillion pairs, so ``pairs`` holds
    ``(member, other, shared)`` for non-hub groups only, and ``in_hubs`` holds ``(hub, member)``
    with a numeric ID for each hub. The pairs are materialized only when ``listed`` is accessed.
    Until then, requested pairs are counted on demand from ``non_hub_memberships``, in which each
    group has a ``weight``.
    """

    def __init__(
        self,
        pairs: DataFrame | Snapshot,
        non_hub_memberships: Snapshot | None = None,
        hub_memberships: Snapshot | None = None,
    ) -> None:
        self._pairs = pairs
        self._ordinary = non_hub_memberships
        self.in_hubs = hub_memberships

    @classmethod
    def of(cls, memberships: Snapshot) -> PairCounts:
        group_stats = memberships.frame.groupBy("group").agg(
            F.expr("count(*) size"), _set_digest("member")
        )
        large_groups = materialize(
            group_stats.where(F.col("size") > min(FOLDED_MEMBERS, HUB_MEMBERS))
        )
        if not large_groups.rows:
            weighted = replace(
                memberships, frame=memberships.frame.withColumn("weight", F.lit(1))
            )
            return cls(all_pair_counts(memberships), weighted)
        unique_groups = large_groups.frame.groupBy("digest").agg(
            F.expr("min(group) group"), F.expr("count(*) n")
        )
        group_metadata = materialize(
            large_groups.frame.join(unique_groups, "group", "left").selectExpr(
                "group",
                "size",
                "coalesce(n, 0) AS weight",
                f"if(size > {HUB_MEMBERS}, monotonically_increasing_id(), NULL) AS hub",
            ),
            hubs=F.count("hub"),
        )
        enriched = materialize(
            lookup_join(
                memberships.frame, group_metadata, ["group"], "left", "size"
            ).drop("size")
        )
        non_hub_memberships = enriched.where(f"hub IS NULL AND {_WEIGHT} > 0")
        hub_memberships = enriched.frame.where("hub IS NOT NULL").select(
            "hub", "member"
        )
        hub_snapshot = (
            materialize(hub_memberships) if group_metadata.metrics["hubs"] else None
        )
        return cls(
            all_pair_counts(non_hub_memberships, _WEIGHT),
            non_hub_memberships,
            hub_snapshot,
        )

    @property
    def listed(self) -> Snapshot:
        """Pair counts for all non-hub groups, materialized on first access."""
        if isinstance(self._pairs, DataFrame):
            self._pairs = materialize(self._pairs)
        return self._pairs

    def listed_for(self, members: Snapshot) -> DataFrame:
        """Return the rows of ``listed`` whose ``member`` is in ``members``."""
        if isinstance(self._pairs, Snapshot):
            return lookup_join(self._pairs.frame, members, ["member"], "left_semi")
        return self._count(self._meetings(self._groups_of(members), self._ordinary))

    def add_to(self, pairs: DataFrame) -> DataFrame:
        """Add the ``shared`` group count to ``(member, other)`` rows, defaulting to 0."""
        if isinstance(self._pairs, Snapshot) and can_broadcast_pairs(self._pairs):
            with_counts = pairs.join(F.broadcast(self._pairs.frame), _PAIR, "left")
            return self._add_hubs(with_counts.fillna(0, "shared"))
        pairs = materialize_if_expensive(pairs)
        distinct_pairs = materialize(pairs.select(*_PAIR).distinct())
        non_hub_counts = (
            self._pairs.frame
            if isinstance(self._pairs, Snapshot)
            else self._intersect(distinct_pairs)
        )
        counts = self._add_hubs(
            distinct_pairs.frame.join(non_hub_counts, _PAIR, "left").fillna(0, "shared")
        )
        nonzero_counts = materialize(counts.where("shared > 0"))
        return lookup_join(pairs, nonzero_counts, _PAIR, "left").fillna(0, "shared")

    def best_partners(self, members: DataFrame) -> DataFrame:
        """Return ``(member, other, shared)`` candidates that include each member's top matches.

        ``members`` has one ``(member, depth, cost)`` row per member and is read only if there are
        hubs. The result includes each member's top ``depth`` matches under any ranking that, all
        else being equal, prefers more shared groups, then lower cost, then the smaller ``other``.
        Candidates that share only hubs with a member, and the same number of them, differ only in
        cost and ID, so all but the first few can be pruned.
        """
        all_pairs = (
            self._pairs if isinstance(self._pairs, DataFrame) else self._pairs.frame
        )
        pairs = all_pairs.where("member <> other")
        if self.in_hubs is None:
            return pairs
        hub_members = materialize(
            self._hub_lists.frame.join(members, "member"), depth=F.max("depth")
        )
        candidates = pairs.unionByName(
            _top_hub_partners(hub_members).withColumn("shared", F.lit(0))
        )
        deduplicated = candidates.groupBy("member", "other").agg(
            F.max("shared").alias("shared")
        )
        return self._add_hubs(deduplicated)

    def _intersect(self, wanted: Snapshot) -> DataFrame:
        """Count shared non-hub groups for the ``wanted`` pairs, possibly returning extra pairs.

        A single join intersects the groups of all left members with those of all right members,
        so each member's group list is read only once, even if the member appears in many pairs.
        """
        left_memberships, right_memberships = (
            self._groups_of(
                materialize(
                    wanted.frame.select(F.col(col_name).alias("member")).distinct()
                )
            )
            for col_name in _PAIR
        )
        cooccurrences = self._meetings(left_memberships, right_memberships)
        if can_broadcast_pairs(wanted):
            cooccurrences = cooccurrences.join(
                F.broadcast(wanted.frame), _PAIR, "left_semi"
            )
        return self._count(cooccurrences)

    def _groups_of(self, members: Snapshot) -> Snapshot:
        memberships = self._ordinary.frame.select("group", "member", "weight")
        return materialize(lookup_join(memberships, members, ["member"], "left_semi"))

    @staticmethod
    def _meetings(memberships: Snapshot, seconds: Snapshot) -> DataFrame:
        other_members = seconds.select("group", "member").rename(member="other")
        return expanding_join(memberships, other_members, ["group"], ["member"])

    @staticmethod
    def _count(cooccurrences: DataFrame) -> DataFrame:
        return cooccurrences.groupBy(*_PAIR).agg(F.expr(f"sum({_WEIGHT}) AS shared"))

    @cached_property
    def _hub_lists(self) -> Snapshot:
        """One ``(member, hubs, digest)`` row per member. Hubs are large, so each list is short."""
        by_member = self.in_hubs.frame.groupBy("member")
        return materialize(
            by_member.agg(F.collect_list("hub").alias("hubs"), _set_digest("hub"))
        )

    def _add_hubs(self, pair_counts: DataFrame) -> DataFrame:
        if self.in_hubs is None:
            return pair_counts
        member_hubs = self._hub_lists.select("member", "hubs")
        other_hubs = member_hubs.rename(member="other", hubs="other_hubs")
        joined = lookup_join(
            lookup_join(pair_counts, member_hubs, ["member"], "left"),
            other_hubs,
            ["other"],
            "left",
        )
        shared_count = F.expr(
            "shared + coalesce(array_size(array_intersect(hubs, other_hubs)), 0)"
        )
        return joined.withColumn("shared", shared_count).select(*pair_counts.columns)


def _set_digest(element_col: str) -> Column:
    """Return an aggregate that hashes a set to 128 bits, with negligible collision risk."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), element_col)).alias(seed)
        for seed in ("low", "high")
    )
    return F.struct(*hashes).alias("digest")


def _top_hub_partners(members: Snapshot) -> DataFrame:
    """Return the lowest-cost ``(member, other)`` candidates per member and shared hub count.

    Members with the same hubs form an equivalence class and share one candidate list, built from
    the top members of overlapping classes. One extra entry is fetched to allow for a self-match.
    """
    hub_members = members.frame.withColumn("depth", F.col("depth") + 1)
    classes = hub_members.groupBy("digest").agg(
        F.max("depth").alias("depth"),
        F.first("hubs").alias("hubs"),
        F.min(F.struct("cost", "member")).alias("head"),
    )
    classes_by_hub = materialize(
        classes.withColumn("hub", F.explode("hubs")).drop("hubs")
    )
    other_classes = classes_by_hub.select("digest", "head", "hub").rename(
        digest="other_digest"
    )
    overlap_counts = (
        expanding_join(
            classes_by_hub.select("digest", "depth", "hub"),
            other_classes,
            ["hub"],
            ["digest"],
        )
        .groupBy("digest", "depth", "other_digest", "head")
        .agg(F.count("*").alias("common"))
    )
    # Prune classes whose best member is outside the top k, since their other members rank lower.
    max_depth = (members.metrics["depth"] or 0) + 1
    top_classes = top_k(
        overlap_counts, ["digest", "common"], ["head"], max_depth
    ).where("rank <= depth")
    other_members = hub_members.selectExpr(
        "digest AS other_digest", "cost", "member AS other"
    )
    order = ["cost", "other"]
    candidates = join_top_entries(
        top_classes.drop("head", "rank"),
        other_members,
        ["other_digest"],
        order,
        "depth",
    )
    candidate_lists = materialize(candidates.select("digest", "common", *order)).frame

    list_keys = materialize(candidate_lists.select("digest", "common").distinct())
    requests = lookup_join(
        hub_members.select("member", "digest", "depth"), list_keys, ["digest"]
    )
    top_candidates = join_top_entries(
        requests, candidate_lists, ["digest", "common"], order, "depth"
    )
    return top_candidates.where("member <> other").select("member", "other")
