"""Graph analytics over ``(caller, callee)`` phone call records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.graph.contraction import dense_circles, canonicalize_labels
from batchlens.operators.graph.pagerank import pagerank
from batchlens.operators.graph.paths import breadth_first_search
from batchlens.operators.graph.triangles import shared_neighbours, triangle_counts
from batchlens.operators.joins import lookup_join
from batchlens.operators.pairs import PairCounts
from batchlens.operators.projection import both_ways
from batchlens.operators.ranking import top_k
from batchlens.sources.scratch import Snapshot, materialize

# A community with mostly internal calls merges into another only if this share of calls go to it.
COMMUNITY_MIN_SHARE = 0.06

# A phone stays unassigned unless at least this share of its calls are with a single community.
MEMBER_MIN_SHARE = 0.15


def count_calls(calls: DataFrame) -> DataFrame:
    """Count calls per directed pair, returning ``(caller, callee, calls)``."""
    return calls.groupBy("caller", "callee").agg(F.count("*").alias("calls"))


def top_callers(calls: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(callee, rank, caller, calls, share)`` for each callee's top ``k`` callers."""
    counts = count_calls(calls)
    received = counts.groupBy("callee").agg(F.sum("calls").alias("received"))
    return (
        top_k(counts, ["callee"], [F.desc("calls"), "caller"], k)
        .join(received, "callee")
        .selectExpr("callee", "rank", "caller", "calls", "calls / received AS share")
    )


def contact_suggestions(calls: DataFrame, k: int = 5) -> DataFrame:
    """Suggest up to ``k`` new contacts per phone, ranked by the number of common contacts.

    Returns ``(phone, rank, candidate, common)``. Two phones are contacts if each has called the
    other. Candidates have no calls with the phone in either direction.
    """
    pairs = calls.groupBy(
        F.least("caller", "callee").alias("member"),
        F.greatest("caller", "callee").alias("other"),
    ).agg(F.expr("bool_or(caller < callee) AND bool_or(caller > callee) AS mutual"))
    edges = materialize(both_ways(pairs, "member", "other"))
    common = PairCounts.of(
        edges.where("mutual").select("member", "other").rename(other="group")
    )
    # Fetch degree + k matches, since every existing neighbour could outrank the new candidates.
    phones = edges.frame.groupBy("member").agg(
        F.expr(f"count(*) + {k} depth"), F.expr("0 cost")
    )
    candidates = common.best_partners(phones).join(
        edges.frame, ["member", "other"], "left_anti"
    )
    ranked = top_k(candidates, ["member"], [F.desc("shared"), "other"], k)
    return ranked.selectExpr(
        "member AS phone", "rank", "other AS candidate", "shared AS common"
    )


def triangles(calls: DataFrame) -> DataFrame:
    """Return ``(phone, degree, triangles, clustering)`` for each phone.

    ``clustering`` is the local clustering coefficient, which is near 0 for hubs such as hotlines.
    """
    return triangle_counts(
        calls.selectExpr("caller AS src", "callee AS dst")
    ).selectExpr(
        "node AS phone",
        "degree",
        "triangles",
        "if(degree > 1, 2D * triangles / (double(degree) * (degree - 1)), 0D) AS clustering",
    )


def compute_pagerank(
    calls: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank with edges weighted by call count, returning ``(phone, score)``."""
    edges = count_calls(calls).toDF("src", "dst", "weight")
    return pagerank(edges, damping, tolerance).toDF("phone", "score")


def hop_distances(calls: DataFrame) -> DataFrame:
    """Compute hop distances from the phone with the most distinct callees.

    Returns ``(phone, hops, via)``, with null ``hops`` and ``via`` for unreachable phones.
    """
    edges = materialize(
        calls.selectExpr("caller AS src", "callee AS dst").distinct()
    ).frame
    source = edges.groupBy("src").count().orderBy(F.desc("count"), "src").limit(1)
    neighbours = materialize(both_ways(edges, "src", "dst").distinct())
    distances = breadth_first_search(neighbours, source.selectExpr("src AS node"))
    phones = neighbours.frame.selectExpr("src AS node").distinct()
    return phones.join(distances, "node", "left").toDF("phone", "hops", "via")


def detect_communities(
    calls: DataFrame, min_share: float = COMMUNITY_MIN_SHARE
) -> DataFrame:
    """Detect communities of phones that mostly call each other.

    Returns ``(phone, community, members)``, labelling each community by its smallest phone number.

    Every call contributes to an edge weight. Shared neighbours raise the weight, so occasional
    calls between communities have little effect. A degree mismatch between the endpoints lowers
    it, so hubs such as hotlines or mass diallers do not merge communities. Each such hub becomes
    a singleton community, as does any phone connected only to hubs.
    """
    edges = _build_undirected_edges(calls).frame
    phones = materialize(
        edges.groupBy(F.col("src").alias("node")).agg(F.expr("count(*) contacts"))
    )
    enriched = edges.join(
        both_ways(shared_neighbours(edges), "src", "dst"), ["src", "dst"], "left"
    )
    for endpoint in ("src", "dst"):
        degrees = phones.rename(node=endpoint, contacts=f"of_{endpoint}")
        enriched = lookup_join(enriched, degrees, [endpoint], load=f"of_{endpoint}")
    degree_ratio = "least(of_src, of_dst) / greatest(of_src, of_dst)"
    scaled_weight = (
        f"ceil(1000D * weight * {degree_ratio} * (1 + sqrt(nvl(shared, 0))))"
    )
    communities = dense_circles(
        enriched.selectExpr("src", "dst", f"{scaled_weight} weight"), min_share
    )

    # Reassign each member to the community it has the most calls with to correct bad early merges.
    members = _find_dominant_communities(edges, communities).where(
        F.col("share") >= MEMBER_MIN_SHARE
    )
    assigned = materialize(members.select("node", "label"))
    refined = _find_dominant_communities(edges, assigned).join(
        assigned.frame, "node", "left_semi"
    )
    labels = phones.frame.join(refined, "node", "left").selectExpr(
        "node",
        "struct(label IS NULL AS is_alone, coalesce(label, node) AS name) AS label",
    )
    return canonicalize_labels(labels).toDF("phone", "community", "members")


def _find_dominant_communities(edges: DataFrame, communities: Snapshot) -> DataFrame:
    """Return ``(node, label, share)`` for the community each node has the most calls with.

    Ties are broken in favour of the node's current community.
    """
    votes = lookup_join(edges, communities.rename(node="dst"), ["dst"]).selectExpr(
        "src AS node", "label", "weight", "false AS is_own"
    )
    return (
        votes.unionByName(
            communities.frame.selectExpr("*", "0 AS weight", "true AS is_own")
        )
        .groupBy("node", "label")
        .agg(F.sum("weight").alias("weight"), F.max("is_own").alias("is_own"))
        .groupBy("node")
        .agg(
            F.expr("max(struct(weight, is_own, label)).label AS label"),
            F.expr("try_divide(max(weight), sum(weight)) AS share"),
        )
        .dropna()
    )


def _build_undirected_edges(calls: DataFrame) -> Snapshot:
    """Build symmetric ``(src, dst, weight)`` edges, weighted by total calls in both directions."""
    pairs = calls.groupBy(
        F.least("caller", "callee").alias("src"),
        F.greatest("caller", "callee").alias("dst"),
    )
    return materialize(both_ways(pairs.agg(F.count("*").alias("weight")), "src", "dst"))
