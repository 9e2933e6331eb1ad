"""Test the physical plan properties that most affect performance on large inputs."""

from __future__ import annotations

import re
from datetime import date

import pytest

from batchlens.operators import joins
from batchlens.plans import all_queries
from batchlens.records.tower import filter_by_day
from batchlens.sources.scratch import materialize
from tests.helpers import get_physical_plan, capture_write_plans

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, sample_dir, monkeypatch):
    """Provide a function that returns a query's plans for intermediate writes and final output."""
    plans: list[str] = []
    capture_write_plans(monkeypatch, plans.append)

    def get_combined_plan(name: str, data_dir: str = sample_dir) -> str:
        plans.clear()
        plans.append(get_physical_plan(QUERIES[name](spark, data_dir)))
        return "\n".join(plans)

    return get_combined_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("access_log_table", 0),
        ("tower_ping_table", 0),
        ("word_count", 1),
        ("yearly_max_temperature", 1),
        ("page_views", 1),
        ("recommend_top_items", 4),
        ("dwell_top_positions", 2),
        ("thread_replies", 2),
        ("web_kpi_daily_report", 2),
        ("web_sessions", 2),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert len(re.findall(r"\bExchange\b", plan_of(name))) == shuffles


@pytest.mark.parametrize(
    "name", ["dwell_top_positions", "thread_replies", "web_kpi_daily_report"]
)
def test_line_split_and_timestamp_parse_run_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("split(") == plan.count("try_cast(concat(") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    assert "ReadSchema: struct<line:string>" in plan_of("views_by_hour")
    assert "StringContains(line,2015-01-01)" in plan_of("dwell_top_positions")
    pings_df = materialize(QUERIES["tower_ping_table"](spark, sample_dir)).frame
    assert "GreaterThanOrEqual(ts," in get_physical_plan(
        filter_by_day(pings_df, date(2015, 1, 1))
    )


def test_tracked_page_filter_runs_before_aggregation(plan_of):
    plan = plan_of("page_views")
    assert plan.index("partial_count") < plan.index("LeftSemi")


@pytest.mark.parametrize("name", ["hottest_stations_by_year", "top_callers_per_callee"])
def test_top_k_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize("name", ["similar_items", "related_pages"])
@pytest.mark.usefixtures("everything_is_large")
def test_pair_generation_join_runs_once(plan_of, odd_dir, monkeypatch, name):
    input_plans = []
    original_hot_keys = joins.hot_keys

    def spy_on_hot_keys(df, *args):
        input_plans.append(get_physical_plan(df))
        return original_hot_keys(df, *args)

    monkeypatch.setattr(joins, "hot_keys", spy_on_hot_keys)
    assert (
        len(re.findall(r"Join \[group.*member#\d+L? <= other", plan_of(name, odd_dir)))
        == 1
    )
    assert input_plans and not any("Join" in plan for plan in input_plans)


def test_related_pages_are_ranked_without_materializing_pairs(spark, sample_dir):
    final_plan = get_physical_plan(QUERIES["related_pages"](spark, sample_dir))
    assert "BroadcastHashJoin [group" in final_plan and "WindowGroupLimit" in final_plan


def test_row_numbering_shuffles_only_frequent_values(spark, sample_dir):
    final_plan = get_physical_plan(QUERIES["number_ascending"](spark, sample_dir))
    _, shuffle_subplan = final_plan.split("Exchange")
    assert re.search(r"_copies#\d+L > \d+", shuffle_subplan)
