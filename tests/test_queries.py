"""Test every registered query against its reference SQL and on empty input."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from batchlens.plans import all_queries, get_query_sql
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    shrink_size_limits,
    capture_write_plans,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]

UNSCALABLE_OPERATORS_PATTERN = (
    "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython"
)

# Queries that take a different code path for hot keys or tables too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    "ancestor_closure",
    "call_hop_distances",
    "call_triangles",
    "caller_index",
    "contact_suggestions",
    "cooccurrence_incremental_update",
    "document_keywords",
    "family_generations",
    "family_groups",
    "frequent_click_paths",
    "grandparent_pairs",
    "item_association_rules",
    "mail_reply_graph",
    "matrix_gram",
    "matrix_power_iteration",
    "matrix_product_zero_filled",
    "number_descending",
    "rank_unseen_items",
    "recommend_holdout_hit_rate",
    "recommend_top_items",
    "recommendation_reasons",
    "related_pages",
    "sibling_pairs",
    "similar_items",
    "subscriber_encounters",
    "user_vectors",
    "word_document_index",
]


def assert_scales(plan: str) -> None:
    assert not re.findall(UNSCALABLE_OPERATORS_PATTERN, plan), plan


def run(spark, name: str, data_dir: str) -> pa.Table:
    result_df = QUERIES[name](spark, data_dir)
    assert_scales(get_physical_plan(result_df))
    return result_df.toArrow()


@pytest.fixture(scope="class")
def results(request, spark) -> Iterator[dict[str, Future]]:
    """Submit the queries for a class's selected tests and yield their futures by query name.

    Planning dominates the runtime of small queries, so they run concurrently in one session.
    """
    data_dir = request.getfixturevalue(request.cls.folder)
    tests = (test for test in request.session.items if test.cls is request.cls)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        capture_write_plans(patch, assert_scales)
        if getattr(request.cls, "everything_is_large", False):
            shrink_size_limits(patch)
        yield {
            name: pool.submit(run, spark, name, data_dir)
            for name in (test.callspec.params["name"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


def assert_query_result(results: dict[str, Future], name: str, data_dir: str) -> None:
    expected = run_sql(data_dir, get_query_sql(QUERIES[name]))
    assert expected.num_rows
    assert_same_rows(results[name].result(), expected)


class TestSampleData:
    folder = "sample_dir"

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, results, sample_dir, name):
        assert_query_result(results, name, sample_dir)


class TestOddRows:
    folder = "odd_dir"

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, results, odd_dir, name):
        assert_query_result(results, name, odd_dir)


class TestHotKeysAndLargeTables:
    folder = "odd_dir"
    everything_is_large = True

    @pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
    def test_matches_sql(self, results, odd_dir, name):
        assert_query_result(results, name, odd_dir)


class TestEmptyTables:
    folder = "empty_dir"

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_no_rows(self, results, name):
        assert results[name].result().num_rows == 0
