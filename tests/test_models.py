"""Evaluate the ML models on held-out data or against reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from batchlens.models.crawlers import detect_crawlers, held_out_recall, human_page_views
from batchlens.models.item_neighbours import top_items
from batchlens.models.load_forecast import forecast_load
from batchlens.models.next_position import backtest
from batchlens.models.taste import LatentFactorModel
from batchlens.plans import (
    ratings,
    ratings_sql,
    tower,
    tower_sql,
    weather,
    weather_sql,
    web,
)
from batchlens.records.access_log import parse_access_log
from batchlens.sources.tables import load_table
from tests.helpers import frame, make_lines_df, rows, run_sql
from tests.odd_tables import log_line

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"


def load_train_test_split(data_dir: str) -> tuple[dict, dict]:
    splits: tuple[dict, dict] = ({}, {})
    for user, item, rating, _ in rows(run_sql(data_dir, ratings_sql.BEST_RATINGS)):
        splits[user % 5 == item % 5][user, item] = rating
    return splits


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(list(errors)))))


@pytest.mark.parametrize(("scale", "limit"), [("sf0.01", 0.85), ("sf0.1", 0.7)])
def test_predicted_ratings_beat_mean_baseline(spark, data_root, scale, limit):
    data_dir = str(data_root / scale)
    training, held_out = load_train_test_split(data_dir)
    predictions = rows(ratings.rating_prediction(spark, data_dir))
    assert {(user, item): rating for user, item, rating, _ in predictions} == held_out
    mean = np.mean(list(training.values()))
    model_rmse = rmse(rating - predicted for _, _, rating, predicted in predictions)
    assert model_rmse <= limit * rmse(rating - mean for rating in held_out.values())


def test_predicted_ratings_stay_in_range_on_edge_cases(spark, odd_dir):
    training, held_out = load_train_test_split(odd_dir)
    predictions = rows(ratings.rating_prediction(spark, odd_dir))
    assert len(predictions) == len(held_out)
    assert all(
        min(training.values()) <= row[3] <= max(training.values())
        for row in predictions
    )


def test_latent_factor_model_learns_user_item_interactions(spark):
    records = [
        (u, i, 5.0 if (u + i) % 2 else 1.0) for u in range(40) for i in range(40)
    ]
    ratings_df = frame(spark, RATINGS_SCHEMA, records)
    model = LatentFactorModel.fit(ratings_df.where("user_id % 7 <> item_id % 7"))
    predictions = rows(model.predict(ratings_df.where("user_id % 7 = item_id % 7")))
    assert rmse(rating - predicted for _, _, rating, predicted in predictions) < 0.5


@pytest.mark.parametrize("outlier", [3.0, 1e15, 1e308])
def test_latent_factor_model_handles_any_finite_rating(spark, outlier):
    ratings_df = frame(
        spark, RATINGS_SCHEMA, [(1, 1, outlier), (1, 2, 3.0), (2, 1, outlier)]
    )
    predictions = rows(LatentFactorModel.fit(ratings_df, sweeps=1).predict(ratings_df))
    assert all(3.0 <= predicted <= outlier for *_, predicted in predictions)


def test_latent_factor_model_predicts_null_with_empty_training_set(spark, tmp_path):
    LatentFactorModel.fit(frame(spark, RATINGS_SCHEMA, []), sweeps=1).save(
        str(tmp_path / "model")
    )
    model = LatentFactorModel.load(spark, str(tmp_path / "model"))
    assert rows(model.predict(frame(spark, RATINGS_SCHEMA, [(1, 1, 3.0)]))) == [
        (1, 1, 3.0, None)
    ]


def assert_valid_recommendations(recommendations: list[tuple], training: dict) -> None:
    catalogue = {item for _, item in training}
    recs_by_user = defaultdict(list)
    for user, *entry in recommendations:
        recs_by_user[user].append(entry)
    for user, rated_count in Counter(user for user, _ in training).items():
        ranks, items, scores = (
            zip(*recs_by_user[user]) if recs_by_user[user] else ((), (), ())
        )
        assert ranks == tuple(range(1, min(10, len(catalogue) - rated_count) + 1))
        assert len(set(items)) == len(items) and set(items) <= catalogue
        assert not any((user, item) in training for item in items)
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )


def test_recommendations_beat_popularity_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    training, held_out = load_train_test_split(data_dir)
    recommendations = rows(ratings.learned_top_items(spark, data_dir))
    assert_valid_recommendations(recommendations, training)
    rating_counts = Counter(item for _, item in training)
    popular_items = sorted(rating_counts, key=lambda item: (-rating_counts[item], item))
    baseline_hits = sum(
        (user, item) in held_out
        for user in {user for user, _ in training}
        for item in [item for item in popular_items if (user, item) not in training][
            :10
        ]
    )
    assert (
        sum((user, item) in held_out for user, _, item, _ in recommendations)
        >= 1.3 * baseline_hits
    )


def test_recommendations_are_padded_for_isolated_users_and_capped_by_catalogue_size(
    spark, odd_dir
):
    assert_valid_recommendations(
        rows(ratings.learned_top_items(spark, odd_dir)),
        load_train_test_split(odd_dir)[0],
    )
    ratings_df = frame(
        spark, RATINGS_SCHEMA, [(1, 1, 1.0), (1, 2, 1.0), (2, 2, 1.0), (3, 9, 1.0)]
    )
    assert [row[:3] for row in rows(top_items(ratings_df))] == [
        (1, 1, 9),
        (2, 1, 1),
        (2, 2, 9),
        (3, 1, 2),
        (3, 2, 1),
    ]


def test_subscriber_segments_converge_to_compact_clusters(spark, sample_dir):
    sql = f"""
        SELECT imsi, list(hour(ts)) FROM ({tower_sql.COLLAPSE_PINGS})
        GROUP BY imsi HAVING count(*) >= 20
    """
    hours_by_imsi = dict(rows(run_sql(sample_dir, sql)))
    actual = rows(tower.subscriber_segments(spark, sample_dir))
    assert [row[:2] for row in actual] == [
        (imsi, len(hours)) for imsi, hours in hours_by_imsi.items()
    ]
    profiles = np.array(
        [
            np.bincount(hours, minlength=24) / len(hours)
            for hours in hours_by_imsi.values()
        ]
    )
    segments = np.array([segment for _, _, segment in actual])
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.square(profiles[:, None] - centroids).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    total_sum_of_squares = np.square(profiles - profiles.mean(axis=0)).sum()
    assert np.square(profiles - centroids[segments]).sum() <= 0.6 * total_sum_of_squares


def test_fewer_subscribers_than_segments(spark, odd_dir):
    assert rows(tower.subscriber_segments(spark, odd_dir)) == [("u5", 28, 0)]


def test_next_position_beats_most_frequent_transition_baseline(spark, sample_dir):
    moves = [move[:4] for move in rows(run_sql(sample_dir, tower_sql.MOVES))]
    cutoff = datetime(2015, 1, 3)
    predictions = rows(tower.next_position_prediction(spark, sample_dir))
    assert [row[:4] for row in predictions] == [
        move for move in moves if move[1] >= cutoff
    ]
    counts = Counter((origin, target) for _, ts, origin, target in moves if ts < cutoff)
    baseline: dict[str, str] = {}
    for origin, target in sorted(counts, key=lambda pair: (-counts[pair], pair)):
        baseline.setdefault(origin, target)
    baseline_hits = sum(
        baseline.get(origin) == target for _, _, origin, target, _ in predictions
    )
    assert (
        sum(target == predicted for *_, target, predicted in predictions)
        >= 1.2 * baseline_hits
    )


def test_next_position_backtest_has_no_data_leakage(spark):
    visits = [
        ("A", 2, 0),
        ("B", 2, 10),
        ("A", 3, 0),
        ("Z", 3, 10),
        ("A", 3, 20),
        ("Z", 3, 30),
    ]
    pings = [
        ("u", position, datetime(2015, 1, day, 8, minute))
        for position, day, minute in visits
    ]
    pings += [
        ("new", "Z", datetime(2015, 1, 3, 8)),
        ("new", "A", datetime(2015, 1, 3, 9)),
    ]
    pings_df = frame(spark, "imsi string, position string, ts timestamp", pings)
    predictions_df = backtest(pings_df, date(2015, 1, 3))
    assert [row[4] for row in rows(predictions_df)] == [None, "B", "A", "B"]


def test_seasonal_fit_matches_least_squares(spark, sample_dir, odd_dir):
    readings = defaultdict(list)
    for station, *reading in rows(
        run_sql(sample_dir, weather_sql.WEATHER_READING_TABLE)
    ):
        readings[station].append(reading)
    actual = rows(weather.station_temperature_model(spark, sample_dir))
    full_year_stations = [
        name for name in readings if len({ts.month for ts, _ in readings[name]}) == 12
    ]
    assert [row[0] for row in actual] == full_year_stations
    for station, *fit in actual:
        timestamps, temperatures = zip(*readings[station])
        t = np.array(
            [
                (ts - datetime(2010, 1, 1)).total_seconds() / 31_557_600
                for ts in timestamps
            ]
        )
        features = np.column_stack(
            [np.ones_like(t), t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)]
        )
        (level, trend, cos_coef, sin_coef), (sse,), *_ = np.linalg.lstsq(
            features, temperatures
        )
        expected_rmse = np.sqrt(sse / len(t))
        assert fit == pytest.approx(
            [len(t), level, trend, np.hypot(cos_coef, sin_coef), expected_rmse]
        )
    assert rows(weather.station_temperature_model(spark, odd_dir)) == []


def test_detects_crawler_with_spoofed_user_agent_but_not_busy_proxy(spark):
    # The traffic is synthetic.
    def crawl(address, **kwargs):
        return [
            log_line(address, path=f"/p{n}", referer='"-"', **kwargs) for n in range(60)
        ]

    def browse(address, num_requests):
        return [
            log_line(address, path=("/p0", "/p1", "/a.css")[n % 3])
            for n in range(num_requests)
        ]

    bot_agent = '"Browser/5.0 (compatible; Examplebot/2.1)"'
    lines = (
        crawl("honest", agent=bot_agent)
        + crawl("script", agent='"fetcher/1.4"')
        + crawl("posing")
    )
    lines += browse("proxy", 600) + [log_line("bookmark", referer='"-"')]
    lines += [line for user in range(40) for line in browse(f"person{user}", 3 + user)]
    log_df = parse_access_log(make_lines_df(spark, *lines, "cut short"))
    clients_df = detect_crawlers(log_df)
    assert rows(clients_df.where("is_crawler").select("remote_addr", "declared")) == [
        ("honest", True),
        ("posing", False),
        ("script", True),
    ]
    assert rows(human_page_views(log_df, clients_df).where("page = '/p5'")) == [
        ("/p5", 0, 3)
    ]
    assert held_out_recall(log_df) == 1


def test_crawler_detection_flags_few_clients_and_none_without_labels(
    spark, data_root, odd_dir
):
    clients = rows(web.crawler_detection(spark, str(data_root / "sf0.1")))
    declared_count, flagged_count = (
        sum(row[index] for row in clients) for index in (2, 4)
    )
    assert declared_count < flagged_count < 0.002 * len(clients)
    proxy = max(clients, key=lambda row: row[1])
    assert not proxy[4]
    assert web.crawler_detection(spark, odd_dir).where("is_crawler").isEmpty()


def test_declared_sample_crawlers_are_detected_when_held_out(spark, data_root):
    log_df = parse_access_log(load_table(spark, str(data_root / "sf0.1"), "access_log"))
    assert held_out_recall(log_df) == 1


@pytest.mark.parametrize(("scale", "limit"), [("sf0.01", 0.85), ("sf0.1", 0.8)])
def test_load_forecast_beats_seasonal_naive_baseline(spark, data_root, scale, limit):
    data_dir = str(data_root / scale)
    start = datetime(2015, 1, 3)
    hourly_counts = rows(run_sql(data_dir, tower_sql.POSITION_HOURLY_LOAD))
    load = Counter({row[:2]: row[2] for row in hourly_counts})
    positions = sorted({position for position, hour in load if hour < start})
    keys = [
        (position, start + timedelta(hours=n))
        for position in positions
        for n in range(24)
    ]
    predictions = rows(tower.position_load_forecast(spark, data_dir))
    assert [row[:3] for row in predictions] == [(*key, load[key]) for key in keys]
    baseline_rmse = rmse(
        load[cell, hour] - load[cell, hour - timedelta(days=1)] for cell, hour in keys
    )
    assert (
        rmse(pings - predicted for _, _, pings, predicted in predictions)
        <= limit * baseline_rmse
    )


def test_load_forecast_ignores_future_data_and_outlier_dates(spark):
    def forecast(pings):
        pings_df = frame(spark, "imsi string, position string, ts timestamp", pings)
        return [row[3] for row in rows(forecast_load(pings_df, date(2015, 1, 3)))]

    history = [
        ("u", "A", datetime(2015, 1, day, 9, minute))
        for day in (1, 2)
        for minute in range(50)
    ]
    future = [("u", cell, datetime(2015, 1, day, 4)) for cell in "AB" for day in (3, 4)]
    predicted = forecast(history)
    assert predicted[9] == pytest.approx(50, rel=0.05) and min(predicted) >= 0
    assert (
        forecast(2 * history + future + [("u", "A", datetime(1970, 1, 1))]) == predicted
    )
    assert sum(forecast(history[:1])) == pytest.approx(1, abs=0.1)
