"""Test the pruned top-N search against a brute-force recommender."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from batchlens.analytics import recommender, score_bounds
from batchlens.analytics.recommender import Recommender, recommend
from batchlens.operators import pairs
from batchlens.plans import all_queries, get_query_sql
from batchlens.session import setting
from batchlens.sources.scratch import materialize
from tests.helpers import assert_same_rows, frame, rows, run_sql

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"


def brute_force_recommendations(ratings: list[tuple], top_n: int) -> list[tuple]:
    explanations = brute_force_explanations(ratings, top_n)
    return sorted(
        (user, item, score, rank) for user, rank, item, score, *_ in explanations
    )


def brute_force_explanations(ratings: list[tuple], top_n: int) -> list[tuple]:
    ratings_by_user: dict[int, dict[int, float]] = defaultdict(dict)
    for user, item, rating in sorted(ratings):
        ratings_by_user[user][item] = rating
    pair_counts = Counter(
        (i, j) for items in ratings_by_user.values() for i in items for j in items
    )
    explanations = []
    for user, items in ratings_by_user.items():
        terms: dict[int, dict[int, float]] = defaultdict(dict)
        for (i, j), n in pair_counts.items():
            if i in items and j not in items:
                terms[j][i] = n * items[i]
        top_items = sorted(terms, key=lambda j: (-sum(terms[j].values()), j))[:top_n]
        for rank, j in enumerate(top_items, start=1):
            reason_item = max(sorted(terms[j]), key=terms[j].get)
            explanations.append(
                (
                    user,
                    rank,
                    j,
                    sum(terms[j].values()),
                    reason_item,
                    terms[j][reason_item],
                )
            )
    return sorted(explanations)


def make_synthetic_ratings(
    seed: int, slope: float, values: list[float], num_heavy_users: int
) -> list[tuple]:
    """Generate ratings where most users rate item 0 and a few others.

    Each heavy user rates half of the catalogue.
    """
    rng = random.Random(seed)
    catalogue = range(-30, 90)
    weights = [rank**-slope for rank in range(1, len(catalogue) + 1)]
    rng.shuffle(weights)
    baskets = [rng.sample(catalogue, 60) for _ in range(num_heavy_users)] + [
        rng.choices(catalogue, weights, k=rng.randrange(6)) + [0] * (rng.random() < 0.8)
        for _ in range(150)
    ]
    return [
        (user, item, rng.choice(values))
        for user, items in enumerate(baskets)
        for item in items
    ]


@pytest.fixture
def short_heads(monkeypatch):
    monkeypatch.setattr(recommender, "HEAD_PARTNERS", (5, 12))
    monkeypatch.setattr(Recommender, "_is_worth_bounding", lambda *_: True)
    monkeypatch.setattr(pairs, "HUB_MEMBERS", 40)


@pytest.mark.parametrize(
    ("slope", "values", "collectors"),
    [
        pytest.param(1.0, [1.0, 2.5, 5.0], 0, id="a few popular items"),
        pytest.param(0.0, [1.0], 0, id="ties everywhere"),
        pytest.param(
            0.5, [-2.0, 0.0, 0.5, 4.0, 5.0], 0, id="zero and negative ratings"
        ),
        pytest.param(0.0, [1.0, 2.0], 1, id="one collector and ties"),
        pytest.param(1.0, [-1.0, 3.0, 4.5], 3, id="several collectors"),
    ],
)
@pytest.mark.usefixtures("short_heads")
def test_pruned_recommendations_match_brute_force(spark, slope, values, collectors):
    ratings = make_synthetic_ratings(len(values), slope, values, collectors)
    assert rows(
        recommend(frame(spark, RATINGS_SCHEMA, ratings), 3)
    ) == brute_force_recommendations(ratings, 3)


@pytest.mark.usefixtures("short_heads")
def test_explanations_match_brute_force_with_truncated_neighbor_lists(spark):
    ratings = make_synthetic_ratings(7, 1.0, [-1.0, 1.0, 1.0, 5.0], 0)
    explanations_df = Recommender.of(frame(spark, RATINGS_SCHEMA, ratings)).explained(3)
    assert rows(explanations_df) == brute_force_explanations(ratings, 3)


@pytest.mark.usefixtures("short_heads")
def test_heavy_user_skips_pruning_and_gets_no_duplicate_items(spark, monkeypatch):
    monkeypatch.setattr(recommender, "MOST_BOUNDED_ITEMS", 3)
    baskets = {1: [1, 2, 3, 4], 2: [1, 5], 3: [1, 5, 6]}
    ratings = [(user, item, 1.0) for user, items in baskets.items() for item in items]
    assert rows(
        recommend(frame(spark, RATINGS_SCHEMA, ratings), 3)
    ) == brute_force_recommendations(ratings, 3)


@pytest.mark.usefixtures("short_heads")
def test_complete_neighbor_lists_avoid_recounting_missing_pairs(spark, monkeypatch):
    monkeypatch.setattr(recommender, "HEAD_PARTNERS", (5, 120))
    monkeypatch.delattr(pairs.PairCounts, "add_to")
    ratings = make_synthetic_ratings(8, 1.0, [1.0, 2.5], 0)
    explanations_df = Recommender.of(frame(spark, RATINGS_SCHEMA, ratings)).explained(3)
    assert rows(explanations_df) == brute_force_explanations(ratings, 3)


@pytest.mark.parametrize(
    "name",
    ["recommend_top_items", "recommendation_reasons", "recommend_holdout_hit_rate"],
)
def test_sample_results_match_sql_without_materializing_all_pairs(
    spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(recommender, "DIRECT_PRODUCTS", 0)
    monkeypatch.setattr(recommender, "HEAD_PARTNERS", (20, 60))
    monkeypatch.setattr(score_bounds, "_PRODUCTS", 700)
    monkeypatch.delattr(pairs.PairCounts, "listed")
    query = all_queries()[name]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "70"):
        assert_same_rows(
            query(spark, sample_dir), run_sql(sample_dir, get_query_sql(query))
        )


def test_hot_item_yields_few_candidates_per_user(spark):
    num_users = 2000
    ratings = [(user, item, 4.0) for user in range(num_users) for item in (-1, user)]
    ratings_snapshot = materialize(frame(spark, RATINGS_SCHEMA, ratings))
    candidates_df = Recommender(ratings_snapshot)._contenders(
        ratings_snapshot, top_n=3, head=12
    )
    assert candidates_df.count() == 3 * num_users


def test_item_cooccurring_with_entire_catalogue_avoids_quadratic_scoring(spark):
    num_users = 40_000
    ratings_df = spark.range(num_users).selectExpr(
        "id AS user_id", "explode(array(-1L, id)) AS item_id", "4D AS rating"
    )
    counts_df = recommend(ratings_df, 2).groupBy("item_id", "score").count()
    assert rows(counts_df) == [
        (0, 4.0, num_users - 1),
        (1, 4.0, num_users - 1),
        (2, 4.0, 2),
    ]


def test_ranking_respects_fractional_scores(spark):
    ratings = [
        (1, 1, 10.0),
        (1, 2, 10.5),
        (2, 1, 1.0),
        (2, 3, 1.0),
        (3, 2, 1.0),
        (3, 4, 1.0),
    ]
    ranked_df = recommend(frame(spark, RATINGS_SCHEMA, ratings)).where("user_id = 1")
    assert rows(ranked_df) == [(1, 3, 10.0, 2), (1, 4, 10.5, 1)]
