"""Tests for clickstream path analysis, using synthetic log lines."""

from __future__ import annotations

from datetime import datetime, timedelta

from batchlens.analytics.web_journeys import _build_session_steps, frequent_routes
from batchlens.analytics.web_visitors import SESSION_GAP_SECONDS
from batchlens.records.access_log import parse_timestamped_views
from tests.helpers import make_lines_df, rows
from tests.odd_tables import log_line


def test_page_reloads_across_time_buckets_collapse_to_one_step(spark):
    pages = [f"/p{n}" for n in range(64)]
    timestamps = [
        datetime(2015, 1, 1) + timedelta(minutes=20 * n) for n in range(3 * len(pages))
    ]
    lines = [
        log_line(f"192.0.2.{client}", f"{ts:%d/Jan/%Y:%H:%M:%S}", pages[n // 3])
        for client in range(3)
        for n, ts in enumerate(timestamps)
    ]
    views_df = parse_timestamped_views(make_lines_df(spark, *lines))
    steps_df, session_count = _build_session_steps(views_df, SESSION_GAP_SECONDS)
    assert (
        steps_df.count()
        == steps_df.select("visit", "step").distinct().count()
        == session_count * 64
        == 192
    )
    routes = [pages[start:end] for start in range(64) for end in range(start + 2, 65)]
    assert rows(frequent_routes(views_df)) == sorted(
        (" ".join(r), len(r), 3, 1.0) for r in routes
    )
