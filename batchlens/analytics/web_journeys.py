"""Referrer attribution and frequent navigation routes."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from batchlens.analytics.web_visitors import SESSION_GAP_SECONDS
from batchlens.functions.times import period_number
from batchlens.operators.joins import lookup_join
from batchlens.records.access_log import Pages, is_tracked
from batchlens.sources.scratch import Snapshot, union_snapshots, materialize

NO_SOURCE = "(none)"

_ROUTE_KEY = ["head", "tail"]


def referrer_attribution(views: DataFrame, pages: Pages, own_domain: str) -> DataFrame:
    """Count tracked views by first- and last-touch source: ``(request, source, first_pv, last_pv)``.

    A referral is a view of any page whose referrer is an HTTP(S) URL on another domain. Each view is
    attributed to the domains of its IP's earliest and latest referrals up to and including that
    second, with ties going to the domain that sorts first. To limit skew from high-traffic proxies,
    views are pre-aggregated by second and page and each day is processed separately. Sources from
    earlier days are then carried forward.
    """
    has_http_referrer = F.col("http_referer").rlike(r'\A"https?://')
    is_referral = has_http_referrer & (F.col("referer_domain") != own_domain)
    per_second_counts = (
        views.withColumn("request", F.when(is_tracked(pages), F.col("request")))
        .withColumn("source", F.when(is_referral, F.col("referer_domain")))
        .withColumns({"day": F.unix_date("day"), "second": F.unix_seconds("ts")})
        .groupBy("remote_addr", "day", "second", "request")
        .agg(F.min("source").alias("source"), F.count("*").alias("pv"))
        .where("request IS NOT NULL OR source IS NOT NULL")
    )
    day_window = Window.partitionBy("remote_addr", "day").orderBy("second")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    intraday_sources = {
        "first_today": _min_source_by("second", "source", day_window),
        "last_today": _min_source_by("-second", "source", day_window),
        "last_of_day": _min_source_by("-second", "source", full_day_window),
    }
    daily_counts = (
        per_second_counts.withColumns(intraday_sources)
        .groupBy("remote_addr", "day", "request", *intraday_sources)
        .agg(F.sum("pv").alias("pv"))
    )
    prior_days_window = Window.partitionBy("remote_addr").orderBy("day")
    prior_days_window = prior_days_window.rangeBetween(Window.unboundedPreceding, -1)
    first_touch = F.coalesce(
        _min_source_by("day", "first_today", prior_days_window), "first_today"
    )
    last_touch = F.coalesce(
        "last_today", _min_source_by("-day", "last_of_day", prior_days_window)
    )
    return (
        daily_counts.withColumn("sources", F.array(first_touch, last_touch))
        .where("request IS NOT NULL")
        .selectExpr("request", "pv", "posexplode(sources) AS (is_last, source)")
        .groupBy("request", F.coalesce("source", F.lit(NO_SOURCE)).alias("source"))
        .agg(
            F.expr("sum(pv * (1 - is_last)) AS first_pv"),
            F.expr("sum(pv * is_last) AS last_pv"),
        )
    )


def frequent_routes(
    views: DataFrame,
    min_sessions: int = 3,
    min_share: float = 0.0002,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Return ``(route, pages, sessions, follow_rate)`` for frequent contiguous page sequences.

    A route must occur in at least ``min_sessions`` sessions and ``min_share`` of all sessions.
    ``follow_rate`` is its session count divided by that of the route without its last page.

    A route can be frequent only if its sub-routes are (the Apriori property), so each iteration
    joins occurrences of the longest routes so far to the routes that follow them. This doubles the
    length covered without collecting a whole session in one task. Routes are shuffled as numeric IDs.
    """
    steps, session_count = _build_session_steps(views, gap_seconds)
    min_support = max(min_sessions, math.ceil(Fraction(str(min_share)) * session_count))
    candidates = steps.selectExpr("visit", "step", "page AS route", "1 AS pages")
    routes = [
        _assign_route_ids(
            _filter_frequent_candidates(candidates, ["route"], min_support)
        )
    ]
    occurrences = [_find_route_occurrences(candidates, routes[0], ["route"])]
    length = 1
    while routes[-1].metrics["longest"] == length:
        heads = (
            occurrences[-1]
            .frame.where(f"pages = {length}")
            .selectExpr("visit", "step", "id head")
        )
        tails = union_snapshots(occurrences).frame.selectExpr(
            "visit",
            f"step - {length} AS step",
            "id AS tail",
            f"pages + {length} AS pages",
        )
        joined = materialize(heads.join(tails, ["visit", "step"]))
        frequent = _filter_frequent_candidates(joined.frame, _ROUTE_KEY, min_support)
        known_routes = union_snapshots(routes)
        for key_col in _ROUTE_KEY:
            route_lookup = known_routes.select("id", "route").rename(
                id=key_col, route=f"{key_col}_route"
            )
            frequent = lookup_join(frequent, route_lookup, [key_col])
        routes.append(
            _assign_route_ids(
                frequent.selectExpr("*", "head_route || ' ' || tail_route route")
            )
        )
        occurrences.append(
            _find_route_occurrences(joined.frame, routes[-1], _ROUTE_KEY)
        )
        joined.discard()
        length *= 2

    all_routes = union_snapshots(routes)
    prefixes = all_routes.select("route", "sessions").rename(
        route="start", sessions="started"
    )
    multi_page_routes = all_routes.frame.where("pages > 1").withColumn(
        "start", F.expr("substring_index(route, ' ', pages - 1)")
    )
    return lookup_join(multi_page_routes, prefixes, ["start"]).selectExpr(
        "route", "pages", "sessions", "sessions / started AS follow_rate"
    )


def _min_source_by(order_expr: str, source_col: str, window: WindowSpec) -> Column:
    """Return the window's non-null source with the lowest ``order_expr``, breaking ties by source."""
    sort_key = F.expr(
        f"nvl2({source_col}, struct({order_expr} AS place, {source_col} AS source), NULL)"
    )
    return F.min(sort_key).over(window)["source"]


def _build_session_steps(views: DataFrame, gap_seconds: int) -> tuple[DataFrame, int]:
    """Return ``(visit, step, page)`` rows and the total session count.

    Consecutive views of the same page collapse into one step. An IP's views within one period of
    ``gap_seconds`` always share a session, so steps are numbered within each period first. A second
    pass over each IP's periods then finds the session boundaries and each period's step offset.
    """
    key_cols = ["remote_addr", "period"]
    period_window = Window.partitionBy(*key_cols).orderBy("second", "page")
    full_period_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    runs = materialize(
        views.withColumn("period", period_number("ts", gap_seconds))
        .select(*key_cols, F.unix_seconds("ts").alias("second"), "page")
        .distinct()
        .withColumn(
            "is_repeat", F.lag("page").over(period_window).eqNullSafe(F.col("page"))
        )
        .withColumn("ended", F.max("second").over(full_period_window))
        .where("NOT is_repeat")
        .withColumn("run", F.row_number().over(period_window))
    ).frame

    ip_window = Window.partitionBy("remote_addr").orderBy("period")
    continues_session = F.col("started") - F.lag("ended").over(ip_window) <= gap_seconds
    continues_run = continues_session & (
        F.lag("last_page").over(ip_window) == F.col("first_page")
    )
    periods = materialize(
        runs.groupBy(*key_cols)
        .agg(
            F.expr("min(second) AS started"),
            F.expr("max(ended) AS ended"),
            F.expr("min_by(page, run) AS first_page"),
            F.expr("max_by(page, run) AS last_page"),
            F.expr("count(*) AS runs"),
        )
        .withColumns(
            {
                "opens": ~continues_session.eqNullSafe(True),
                "merged": F.when(continues_run, 1).otherwise(0),
            }
        )
        .select(
            *key_cols,
            "runs",
            "opens",
            "merged",
            F.count_if("opens").over(ip_window).alias("number"),
            (F.expr("sum(runs - merged)").over(ip_window) - F.col("runs")).alias(
                "offset"
            ),
        ),
        visits=F.count_if("opens"),
    )
    # Drop a period's first run if it continues the last run of the previous period.
    steps = (
        lookup_join(runs, periods, key_cols, load="runs")
        .where("run > merged")
        .selectExpr(
            "concat_ws(' ', remote_addr, number) AS visit",
            "offset + run AS step",
            "page",
        )
    )
    return materialize(steps).frame, periods.metrics["visits"]


def _filter_frequent_candidates(
    candidates: DataFrame, key_cols: list[str], min_support: int
) -> DataFrame:
    counts = candidates.groupBy(*key_cols, "pages").agg(
        F.count_distinct("visit").alias("sessions"), F.count("*").alias("places")
    )
    return counts.where(F.col("sessions") >= min_support)


def _assign_route_ids(routes: DataFrame) -> Snapshot:
    """Assign each route an ``id``, unique across iterations because their route lengths differ."""
    routes_with_ids = routes.withColumn("id", F.monotonically_increasing_id())
    return materialize(
        routes_with_ids.withColumn("id", F.struct("pages", "id")),
        longest=F.max("pages"),
    )


def _find_route_occurrences(
    candidates: DataFrame, routes: Snapshot, join_keys: list[str]
) -> Snapshot:
    """Return ``(visit, step, id, pages)`` with the starting step of each route occurrence."""
    occurrences = lookup_join(
        candidates, routes.select(*join_keys, "id", "places"), join_keys, load="places"
    )
    return materialize(occurrences.select("visit", "step", "id", "pages"))
