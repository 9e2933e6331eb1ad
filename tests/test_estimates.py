"""Tests that compare approximate results with exact brute-force results."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from batchlens.analytics import singular_values
from batchlens.analytics.affinity import similar_users
from batchlens.analytics.calls import detect_communities, compute_pagerank
from batchlens.analytics.singular_values import top_singular_values
from batchlens.analytics.web_estimates import (
    daily_visitor_sketches,
    heavy_hitters,
    response_size_percentiles,
    visitors_by_period,
)
from batchlens.operators import joins
from batchlens.operators.graph import pagerank
from batchlens.plans import calls, matrix, ratings, ratings_sql, web, web_sql
from batchlens.records.calls import parse_valid_calls
from batchlens.records.matrix import split_matrices
from batchlens.sources.tables import load_table
from tests.helpers import frame, rows, run_sql

CELLS_SCHEMA = "row_idx bigint, col_idx bigint, cell_value double"
CALLS_SCHEMA = "caller string, callee string"
OUTLIER_SPECTRUM = [1e8, 5.0, 4.0, 3.0, 2.0, 1.0]


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def exact_pagerank(edges: list[tuple[str, str]]) -> dict[str, float]:
    phones = sorted({phone for edge in edges for phone in edge})
    node_index = {phone: i for i, phone in enumerate(phones)}
    num_nodes = len(phones)
    transitions = np.zeros((num_nodes, num_nodes))
    for caller, callee in edges:
        transitions[node_index[callee], node_index[caller]] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - 0.85 * transitions / transitions.sum(axis=0)
    return dict(
        zip(phones, np.linalg.solve(coefficients, np.full(num_nodes, 0.15 / num_nodes)))
    )


def exact_singular_values(cells: list[tuple]) -> list[float]:
    row_ids, column_ids, values = zip(*cells)
    indices = [np.unique(ids, return_inverse=True)[1] for ids in (row_ids, column_ids)]
    dense = np.zeros([axis.max() + 1 for axis in indices])
    np.add.at(dense, tuple(indices), values)
    return list(np.linalg.svd(dense, compute_uv=False)[:5])


def make_matrix_with_spectrum(values: list[float]) -> list[tuple]:
    """Return the cells of a dense matrix with the given singular values."""
    left, right = np.linalg.qr(
        np.random.default_rng(0).normal(size=(2, *[len(values)] * 2))
    ).Q
    return [(*index, value) for index, value in np.ndenumerate(left * values @ right)]


def test_pagerank_is_within_one_percent_for_every_node(spark, data_dir):
    scores = dict(rows(calls.call_pagerank(spark, data_dir)))
    exact = exact_pagerank(
        rows(parse_valid_calls(load_table(spark, data_dir, "call_lines")))
    )
    assert scores == pytest.approx(exact, rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.usefixtures("everything_is_large")
def test_pagerank_with_hub_linked_to_long_chain_and_cycle(spark):
    edges = [(f"fan{n}", "c0") for n in range(200)] + [
        ("c0", f"fan{n}") for n in range(5)
    ]
    edges += [(f"c{n}", f"c{n + 1}") for n in range(20)] * 9 + [("c20", "c17")]
    scores = dict(rows(compute_pagerank(frame(spark, CALLS_SCHEMA, edges))))
    assert scores == pytest.approx(exact_pagerank(edges), rel=0.01)


@pytest.mark.parametrize(
    "placed_rows", [10**6, 600], ids=["whole blocks", "a block in slices"]
)
def test_pagerank_iterations_store_rows_per_block_not_per_node(
    spark, monkeypatch, placed_rows
):
    tables, original_store = [], pagerank._store

    def store_spy(values):
        tables.append(original_store(values))
        return tables[-1]

    monkeypatch.setattr(pagerank, "_store", store_spy)
    monkeypatch.setattr(joins, "PLACED_ROWS", placed_rows)
    edges = [("dialler", str(n)) for n in range(1000)] + [("7", "dialler")]
    edges += [(str(n), str(n * n % 5)) for n in range(5, 9)]
    scores = dict(rows(compute_pagerank(frame(spark, CALLS_SCHEMA, edges))))
    assert scores == pytest.approx(exact_pagerank(edges), rel=0.01)
    assert max(table.rows for table in tables) < 100


def test_singular_values_are_within_one_percent(spark, data_dir):
    a, _ = split_matrices(load_table(spark, data_dir, "matrix_cells"))
    ranks, values = zip(*rows(matrix.matrix_top_singular_values(spark, data_dir)))
    assert ranks == (1, 2, 3, 4, 5)
    assert values == pytest.approx(exact_singular_values(rows(a)), rel=0.01)


@pytest.mark.parametrize(
    "cells",
    [
        pytest.param(
            [(n, n, 3.0 if n < 4 else 1.0) for n in range(60)], id="equal values"
        ),
        pytest.param([(n % 2, n, n - 9.0) for n in range(40)], id="two rows"),
        pytest.param(
            [(i, j, (i + 1.0) * j) for i in range(7) for j in range(6)], id="rank one"
        ),
        pytest.param([(n, n, 0.0) for n in range(3)], id="stored zeros"),
        pytest.param([(n, n, 1e200 / (n + 1)) for n in range(30)], id="huge values"),
        pytest.param(
            [(n, n, 1 / n if n else 1e4) for n in range(200)], id="one value dominates"
        ),
        pytest.param(
            [(n, n, value) for n, value in enumerate(OUTLIER_SPECTRUM)], id="an outlier"
        ),
        pytest.param(
            make_matrix_with_spectrum(OUTLIER_SPECTRUM), id="a rotated outlier"
        ),
        pytest.param(
            make_matrix_with_spectrum([1e11, 1e6, *np.linspace(1, 3, 38)]),
            id="three scales",
        ),
    ],
)
def test_singular_values_of_edge_case_matrices(spark, cells):
    values = [
        value
        for _, value in rows(top_singular_values(frame(spark, CELLS_SCHEMA, cells)))
    ]
    assert values == pytest.approx(exact_singular_values(cells), rel=0.01, abs=1e-9)


@pytest.mark.usefixtures("everything_is_large")
def test_singular_values_of_large_matrix_with_small_spectral_gap(spark):
    diagonal = spark.range(20_000).selectExpr(
        "id AS row_idx", "id AS col_idx", "if(id < 3, 1.05D, 1D) AS cell_value"
    )
    values = [value for _, value in rows(top_singular_values(diagonal))]
    assert values == pytest.approx([1.05, 1.05, 1.05, 1, 1], rel=0.01)


def test_singular_values_need_few_matrix_vector_products(spark, monkeypatch):
    widths = []
    original_multiply = singular_values._multiply

    def multiply_spy(with_cells, vectors, output_axis, width):
        widths.append(width)
        return original_multiply(with_cells, vectors, output_axis, width)

    monkeypatch.setattr(singular_values, "_multiply", multiply_spy)
    cells = [(n, n, 1 / n) for n in range(1, 301)]
    values = [
        value
        for _, value in rows(top_singular_values(frame(spark, CELLS_SCHEMA, cells)))
    ]
    assert values == pytest.approx(exact_singular_values(cells), rel=0.01)
    assert sum(widths) <= 70


def test_unique_visitors_cover_every_page_and_period(spark, data_dir):
    exact_sql = f"""
        SELECT page, coalesce(day::VARCHAR, 'all'), count(DISTINCT remote_addr)
        FROM ({web_sql.TIMED_VIEWS}) GROUP BY GROUPING SETS ((page, day), (page))
    """
    exact = {
        (page, period): ips for page, period, ips in rows(run_sql(data_dir, exact_sql))
    }
    actual = rows(web.approx_unique_visitors(spark, data_dir))
    assert {(page, period): ips for page, period, ips in actual} == pytest.approx(
        exact, rel=0.05
    )


def test_daily_sketches_merge_without_double_counting_visitors(spark):
    views = spark.range(300_000).selectExpr(
        "'/' AS page",
        "date_from_unix_date(int(id % 3)) AS day",
        "string(id DIV 2) AS remote_addr",
    )
    estimates = [
        ips for _, _, ips in rows(visitors_by_period(daily_visitor_sketches(views)))
    ]
    assert estimates == pytest.approx([100_000, 100_000, 100_000, 150_000], rel=0.03)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total = 200_000
    views = spark.range(total, numPartitions=7).selectExpr(
        "if(id % 3 = 0, '', string(id)) AS remote_addr",
        "if(id % 500 < 9, string(id % 500), if(id % 1001 = 0, 'rare', string(-id))) AS request",
        "string(id % 1100) AS http_referer",
    )
    actual = {(kind, label): pv for kind, label, pv in rows(heavy_hitters(views))}
    exact = {("address", ""): total / 3} | {
        ("path", str(n)): total / 500 for n in range(9)
    }
    assert actual == pytest.approx(exact, abs=total / 1000)


def test_heavy_hitters_in_logs(spark, data_dir):
    sql = f"SELECT remote_addr, request, http_referer FROM ({web_sql.VALID_REQUESTS})"
    views = rows(run_sql(data_dir, sql))
    exact = Counter(
        pair for view in views for pair in zip(("address", "path", "referer"), view)
    )
    actual = {
        row[:2]: row[2] for row in rows(web.approx_heavy_hitters(spark, data_dir))
    }
    margin = len(views) / 1000
    assert {key for key, n in exact.items() if n >= 2 * margin} <= actual.keys()
    assert all(
        exact[key] >= margin and abs(pv - exact[key]) <= margin
        for key, pv in actual.items()
    )


def test_response_size_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    sql = f"""
        SELECT day, list(body_bytes_sent) FROM ({web_sql.TIMED_VIEWS})
        WHERE body_bytes_sent IS NOT NULL GROUP BY day
    """
    sizes = {day: np.array(values) for day, values in rows(run_sql(data_dir, sql))}
    actual = rows(web.approx_response_size_percentiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, p) for day in sizes for p in (50, 90, 99)
    ]
    for day, percentile, n, size in actual:
        assert n == len(sizes[day]) and size in sizes[day]
        assert 100 * np.mean(sizes[day] < size) <= percentile + 0.5
        assert 100 * np.mean(sizes[day] <= size) >= percentile - 0.5


def test_response_size_percentiles_keep_bigint_precision_and_rank_accuracy_at_scale(
    spark,
):
    min_size = 2**53 + 1
    large_df = spark.range(1_000_000).selectExpr(
        "1 AS day", f"{min_size} + 2 * id AS body_bytes_sent"
    )
    small_df = frame(
        spark, "day int, body_bytes_sent bigint", [(0, min_size), (2, None)]
    )
    actual = rows(response_size_percentiles(large_df.union(small_df)))
    assert (
        actual[:3] == [(0, p, 1, min_size) for p in (50, 90, 99)] and len(actual) == 6
    )
    for _, percentile, _, size in actual[3:]:
        assert size % 2 and (size - min_size) / 20_000 == pytest.approx(
            percentile, abs=0.25
        )


def test_similar_users_have_high_recall_and_no_false_positives(spark, data_dir):
    items = defaultdict(set)
    for user, item, *_ in rows(run_sql(data_dir, ratings_sql.VALID_RATINGS)):
        items[user].add(item)
    jaccard_scores = {
        (a, b, len(items[a] & items[b]) / len(items[a] | items[b]))
        for a, b in combinations(
            sorted(user for user in items if len(items[user]) >= 5), 2
        )
    }
    true_pairs = {pair for pair in jaccard_scores if pair[2] >= 0.6}
    actual = rows(ratings.approx_similar_users(spark, data_dir))
    assert true_pairs and set(actual) <= true_pairs
    assert len(actual) == len(set(actual)) >= 0.9 * len(true_pairs)


def test_similar_users_when_all_users_share_one_item(spark):
    first_items = [
        100 * pair_id + offset for pair_id in range(1000) for offset in (0, 2)
    ]
    user_items = [
        (user, first + n) for user, first in enumerate(first_items) for n in range(7)
    ]
    user_items += [(user, -1) for user in range(len(first_items))]
    actual = rows(
        similar_users(frame(spark, "user_id bigint, item_id bigint", user_items))
    )
    assert set(actual) <= {(user, user + 1, 0.6) for user in range(0, 2000, 2)}
    assert len(actual) >= 985


@pytest.mark.usefixtures("everything_is_large")
def test_similar_users_at_threshold_and_with_identical_item_sets(spark):
    first_items = [
        100 * pair_id + offset for pair_id in range(200) for offset in (0, 2)
    ]
    borderline = [
        (user, first + n) for user, first in enumerate(first_items) for n in range(8)
    ]
    identical = [(-user, -item) for user in range(1, 11) for item in range(1, 6)]
    actual = similar_users(
        frame(spark, "user_id bigint, item_id bigint", borderline + identical)
    )
    counts = dict(rows(actual.groupBy("similarity").count()))
    assert counts.keys() == {0.6, 1.0} and counts[0.6] >= 194 and counts[1.0] == 45


def test_communities_recover_planted_cliques_and_isolate_hub(spark):
    cliques = [
        [f"{clique:02d}-{member}" for member in range(7)] for clique in range(15)
    ]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)] * 2
    edges += [(clique[3], cliques[n - 1][5]) for n, clique in enumerate(cliques)]
    edges += [(phone, "hotline") for clique in cliques for phone in clique] + [
        ("lone", "hotline")
    ]
    expected = [(phone, clique[0], 7) for clique in cliques for phone in clique]
    expected += [("hotline", "hotline", 1), ("lone", "lone", 1)]
    assert rows(detect_communities(frame(spark, CALLS_SCHEMA, edges))) == expected


@pytest.mark.usefixtures("everything_is_large")
def test_communities_separate_two_bridged_triangles(spark):
    edges = [*combinations("abc", 2), *combinations("xyz", 2), ("c", "x")]
    actual = rows(detect_communities(frame(spark, CALLS_SCHEMA, edges)))
    assert [community for _, community, _ in actual] == list("aaaxxx")


def make_isolated_call_pairs(
    num_pairs: int, calls_per_pair: int
) -> list[tuple[str, str]]:
    return [(f"x{n}", f"y{n}") for n in range(num_pairs)] * calls_per_pair


def test_clique_is_not_split_in_graph_with_many_isolated_pairs(spark):
    edges = [*combinations("abcdefghijkl", 2), *make_isolated_call_pairs(1000, 1)]
    actual = rows(detect_communities(frame(spark, CALLS_SCHEMA, edges)))
    assert actual[:12] == [(phone, "a", 12) for phone in "abcdefghijkl"]


@pytest.mark.parametrize(
    "others",
    [make_isolated_call_pairs(20, 100), make_isolated_call_pairs(1000, 2)],
    ids=["few", "many"],
)
def test_hierarchical_community_is_fully_merged_regardless_of_other_components(
    spark, others
):
    calls_by_level = {1: 20, 2: 5, 3: 2}
    community_edges = [
        (f"c{a}", f"c{b}")
        for a, b in combinations(range(8), 2)
        for _ in range(calls_by_level[(a ^ b).bit_length()])
    ]
    actual = rows(
        detect_communities(frame(spark, CALLS_SCHEMA, community_edges + others))
    )
    assert actual[:8] == [(f"c{member}", "c0", 8) for member in range(8)]


def make_random_call_graph(
    prefix: str, num_nodes: int, avg_degree: int
) -> list[tuple[str, str]]:
    rng = np.random.default_rng(num_nodes)
    pairs = combinations((f"{prefix}-{member:03d}" for member in range(num_nodes)), 2)
    return [pair for pair in pairs if rng.random() * (num_nodes - 1) < avg_degree]


def test_communities_of_varying_size_are_neither_split_nor_merged(spark):
    specs = {
        "a": (18, 17),
        "b": (30, 29),
        "c": (200, 199),
        "d": (100, 25),
        "e": (600, 40),
    }
    edges = [
        edge
        for name, spec in specs.items()
        for edge in make_random_call_graph(name, *spec)
    ]
    edges += [
        (f"{a}-{n:03d}", f"{b}-{n:03d}")
        for a, b in combinations(specs, 2)
        for n in (1, 2)
    ]
    actual = (
        detect_communities(frame(spark, CALLS_SCHEMA, edges))
        .select("community", "members")
        .distinct()
    )
    assert rows(actual) == [(f"{name}-000", size) for name, (size, _) in specs.items()]


def test_single_community_graph_is_not_split(spark):
    actual = detect_communities(
        frame(spark, CALLS_SCHEMA, make_random_call_graph("a", 100, 25))
    )
    assert rows(actual.select("community", "members").distinct()) == [("a-000", 100)]


def test_sample_call_communities_have_high_modularity(spark, sample_dir):
    actual = rows(calls.call_communities(spark, sample_dir))
    community = {phone: name for phone, name, _ in actual}
    edges = rows(parse_valid_calls(load_table(spark, sample_dir, "call_lines")))
    internal_fraction = np.mean([community[a] == community[b] for a, b in edges])
    degree_sums = Counter(community[phone] for edge in edges for phone in edge)
    modularity = internal_fraction - sum(
        (n / (2 * len(edges))) ** 2 for n in degree_sums.values()
    )
    assert len(actual) == len({phone for edge in edges for phone in edge})
    assert modularity > 0.6
