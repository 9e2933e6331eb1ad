"""Predict a subscriber's next position from the most specific matching habit."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.analytics.dwell import deduplicate_pings
from batchlens.analytics.mobility import moves
from batchlens.functions.times import hour_of_day
from batchlens.operators.joins import lookup_join
from batchlens.operators.sets import union_all
from batchlens.sources.scratch import Snapshot, materialize

DAY_PART_HOURS = 3

# SQL expressions for each habit's priority, subscriber and context, from most to least specific.
HABIT_BY_SUBSCRIBER_TIME = "1, imsi, string(day_part)"
HABIT_BY_SUBSCRIBER_ORIGIN = "2, imsi, from_position"
HABIT_BY_SUBSCRIBER = "3, imsi, ''"
HABIT_BY_ORIGIN = "4, '', from_position"

_HABIT_KEY = ["habit", "whose", "context"]


def fit_habits(timeline: DataFrame, past_moves: DataFrame) -> Snapshot:
    """Return ``(habit, whose, context, guess)`` with the most frequent position per habit key.

    Each move is also counted in the reverse direction at half weight.
    """
    visits = _with_day_part(timeline, "ts").selectExpr(
        "*", "position AS guess", "1 AS weight"
    )
    forward = past_moves.selectExpr(
        "imsi", "from_position", "to_position AS guess", "2 AS weight"
    )
    reverse = past_moves.selectExpr(
        "imsi", "to_position AS from_position", "from_position AS guess", "1 AS weight"
    )
    observations = union_all(
        [
            _stack_habit_keys(
                visits,
                ["guess", "weight"],
                HABIT_BY_SUBSCRIBER_TIME,
                HABIT_BY_SUBSCRIBER,
            ),
            _stack_habit_keys(
                forward,
                ["guess", "weight"],
                HABIT_BY_SUBSCRIBER_ORIGIN,
                HABIT_BY_ORIGIN,
            ),
            _stack_habit_keys(reverse, ["guess", "weight"], HABIT_BY_SUBSCRIBER_ORIGIN),
        ]
    )
    weights = observations.groupBy(*_HABIT_KEY, "guess").agg(
        F.sum("weight").alias("weight")
    )
    top_position = F.expr("min(struct(-weight, guess)).guess AS guess")
    return materialize(weights.groupBy(*_HABIT_KEY).agg(top_position))


def predict(habits: Snapshot, departures: DataFrame) -> DataFrame:
    """Add a nullable ``predicted`` column to distinct ``(imsi, moved_at, from_position)`` rows."""
    keyed_departures = _stack_habit_keys(
        _with_day_part(departures, "moved_at"),
        departures.columns,
        HABIT_BY_SUBSCRIBER_TIME,
        HABIT_BY_SUBSCRIBER_ORIGIN,
        HABIT_BY_SUBSCRIBER,
        HABIT_BY_ORIGIN,
    )
    prediction = F.expr(
        "min_by(guess, if(guess <> from_position, habit, NULL)) AS predicted"
    )
    candidates = lookup_join(keyed_departures, habits, _HABIT_KEY, "left")
    return candidates.groupBy(*departures.columns).agg(prediction)


def backtest(pings: DataFrame, first_test_day: date) -> DataFrame:
    """Train on the days before ``first_test_day`` and predict every move from that day on."""
    cutoff = datetime.combine(first_test_day, time(), UTC)
    timeline = materialize(deduplicate_pings(pings)).frame
    all_moves = materialize(moves(timeline).drop("seconds")).frame
    habits = fit_habits(
        timeline.where(F.col("ts") < cutoff),
        all_moves.where(F.col("moved_at") < cutoff),
    )
    return predict(habits, all_moves.where(F.col("moved_at") >= cutoff))


def _with_day_part(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn("day_part", F.floor(hour_of_day(ts_col) / DAY_PART_HOURS))


def _stack_habit_keys(df: DataFrame, keep_cols: list[str], *habits: str) -> DataFrame:
    stack_expr = (
        f"stack({len(habits)}, {', '.join(habits)}) AS ({', '.join(_HABIT_KEY)})"
    )
    return df.selectExpr(*keep_cols, stack_expr)
