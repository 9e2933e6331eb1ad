"""Approximate web traffic metrics using fixed-size sketches that are merged before the shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** 14 registers give a standard error of 0.8%; low-cardinality sketches stay small.
VISITOR_SKETCH_BITS = 14

# A KLL sketch of this size keeps the rank error of a percentile within 0.1%.
PERCENTILE_SKETCH_SIZE = 4_096

# Per-task sketches are merged into this many intermediate groups before the final merge.
COMBINE_GROUPS = 512

HEAVY_HITTER_KINDS = {
    "address": "remote_addr",
    "path": "request",
    "referer": "http_referer",
}


def daily_visitor_sketches(views: DataFrame) -> DataFrame:
    """Return ``(page, day, visitors)``, where ``visitors`` is a HyperLogLog sketch of the IPs."""
    # Hash first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("remote_addr"), VISITOR_SKETCH_BITS)
    return views.groupBy("page", "day").agg(sketch.alias("visitors"))


def visitors_between(sketches: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return ``(page, ips)`` with the estimated distinct IP count over an inclusive date range."""
    sketches_in_range = sketches.where(F.col("day").between(first_day, last_day))
    return sketches_in_range.groupBy("page").agg(_estimate_visitor_union().alias("ips"))


def visitors_by_period(sketches: DataFrame) -> DataFrame:
    """Return ``(page, period, ips)`` per day, plus an overall estimate with period ``all``."""
    daily = sketches.select(
        "page",
        F.col("day").cast("string").alias("period"),
        F.hll_sketch_estimate("visitors").alias("ips"),
    )
    overall = sketches.groupBy("page").agg(
        F.lit("all").alias("period"), _estimate_visitor_union().alias("ips")
    )
    return daily.unionByName(overall)


def heavy_hitters(views: DataFrame, min_share: float = 1 / 500) -> DataFrame:
    """Return ``(kind, label, pv)`` for IPs, paths and referrers in at least ``min_share`` of views.

    There are no false negatives, and no false positives below half the threshold: a sketch tracking
    ``m`` labels overcounts by at most ``3 / m`` of all views, which is kept below a quarter of
    ``min_share``.
    """
    max_items_tracked = math.ceil(12 / min_share)
    max_results = math.ceil(2 / min_share)
    map_args = ", ".join(
        f"'{kind}', {column}" for kind, column in HEAVY_HITTER_KINDS.items()
    )
    labels = views.selectExpr(
        f"explode(map({map_args})) AS (kind, label)",
        f"spark_partition_id() % {COMBINE_GROUPS} AS combine_group",
    )
    partial_sketches = labels.groupBy("kind", "combine_group").agg(
        F.expr(f"approx_top_k_accumulate(label, {max_items_tracked}) AS summary"),
        F.count("*").alias("views"),
    )
    merged_sketch = F.expr(
        f"approx_top_k_combine(summary, {max_items_tracked}) AS summary"
    )
    top_labels_expr = (
        f"inline(approx_top_k_estimate(summary, {max_results})) AS (label, pv)"
    )
    return (
        partial_sketches.groupBy("kind")
        .agg(merged_sketch, F.sum("views").alias("views"))
        .selectExpr("kind", "views", top_labels_expr)
        .where(F.col("pv") >= F.col("views") * (0.75 * min_share))
        .drop("views")
    )


def response_size_percentiles(
    views: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily response size percentiles as ``(day, percentile, n, bytes)``.

    The sketch retains a sample of the sizes as 64-bit integers, so ``bytes`` is always one of the
    day's ``n`` observed values.
    """
    response_size = F.col("body_bytes_sent")
    sketch = F.kll_sketch_agg_bigint(response_size, PERCENTILE_SKETCH_SIZE)
    daily_sketches = views.groupBy("day").agg(
        F.count(response_size).alias("n"), sketch.alias("sizes")
    )
    estimates = F.kll_sketch_get_quantile_bigint(
        "sizes", F.lit([p / 100 for p in percentiles])
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), estimates)
    return (
        daily_sketches.where("n > 0")
        .select("day", "n", F.explode(by_percentile).alias("percentile", "bytes"))
        .select("day", "percentile", "n", "bytes")
    )


def _estimate_visitor_union() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("visitors"))
