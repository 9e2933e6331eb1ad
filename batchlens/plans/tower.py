"""Queries over the two cell-tower feeds."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from batchlens.analytics import dwell, mobility
from batchlens.incremental.store import Store, backfill, assign_batches_by_arrival
from batchlens.incremental.tower import DailyDwell, LastPositions, PingArchive
from batchlens.models import load_forecast, next_position, segments
from batchlens.records import tower
from batchlens.sources.scratch import allocate_scratch_folder
from batchlens.sources.tables import load_table
from batchlens.streaming.replay import replay
from batchlens.streaming.runner import keep_current

# Default dates for the single-day reports and the start of the prediction period.
REPORT_DAY = date(2015, 1, 1)
FIRST_PREDICTED_DAY = date(2015, 1, 3)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw subscriber, position and time fields from both feeds, before validation."""
    fields = tower.union_feeds(_load_lines(spark, data_dir)).dropna(subset="feed")
    return fields.select("feed", "imsi", "position", "time_text")


def tower_ping_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both feeds into a single typed ping table."""
    return tower.build_ping_table(_load_lines(spark, data_dir))


def tower_reject_counts(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count the single-day dwell report's accepted and rejected lines by feed and reason."""
    parsed = tower.parse_pings(_load_lines(spark, data_dir))
    return tower.count_parse_outcomes(
        tower.reject_outside_time_range(parsed, day, dwell.DEFAULT_SLOT_BOUNDARIES[-1])
    )


def on_day(spark: SparkSession, data_dir: str, day: date = REPORT_DAY) -> DataFrame:
    """Return the pings for the given day."""
    return tower.parse_pings_for_day(_load_lines(spark, data_dir), day)


def time_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pings before 17:00 with their time slots."""
    return dwell.assign_time_slots(tower_ping_table(spark, data_dir))


def collapse_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pings to one position per subscriber and second."""
    return dwell.deduplicate_pings(tower_ping_table(spark, data_dir))


def ping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap from each ping before 17:00 to the subscriber's next ping or slot end."""
    return dwell.add_ping_gaps(dwell.assign_time_slots(collapse_pings(spark, data_dir)))


def dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum dwell minutes per subscriber, day, position and slot before 17:00."""
    return dwell.dwell_time(ping_gaps(spark, data_dir))


def top_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three positions by dwell time per subscriber, day and slot before 17:00."""
    return dwell.top_dwell_positions(dwell_time(spark, data_dir))


def dwell_top_positions(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the given day's top three positions by dwell time per subscriber and slot."""
    minutes = dwell.dwell_minutes(
        on_day(spark, data_dir, day), dwell.DEFAULT_SLOT_BOUNDARIES
    )
    return dwell.top_dwell_positions(minutes).select(
        "imsi", "slot", "rank", "position", "minutes"
    )


def subscriber_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each subscriber's pings into continuous stays at one position."""
    return mobility.detect_stays(collapse_pings(spark, data_dir))


def subscriber_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriber pairs whose stays at the same cell overlap by at least an hour."""
    return mobility.encounters(subscriber_stays(spark, data_dir))


def home_work_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each subscriber's home and work positions."""
    return dwell.infer_home_and_work(tower_ping_table(spark, data_dir))


def commuter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers by home and work position, where the two differ."""
    return mobility.commuter_flows(home_work_positions(spark, data_dir))


def position_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings and subscribers per cell and hour, flagging each cell's daily peak hour."""
    return mobility.hourly_load(tower_ping_table(spark, data_dir))


def position_load_forecast(
    spark: SparkSession, data_dir: str, day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Return a day's hourly ping counts per cell, with forecasts based on earlier days."""
    return load_forecast.forecast_load(tower_ping_table(spark, data_dir), day)


def position_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of moves between cells."""
    return mobility.origin_destination(mobility.moves(collapse_pings(spark, data_dir)))


def subscriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into four segments by hourly activity."""
    return segments.subscriber_segments(tower_ping_table(spark, data_dir))


def next_position_prediction(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Backtest destination predictions for moves from first_day on, training on earlier days."""
    return next_position.backtest(tower_ping_table(spark, data_dir), first_day)


def dwell_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full-day dwell table from the feeds in arrival order and return it."""
    lines = _load_lines(spark, data_dir)
    store = DailyDwell(spark, allocate_scratch_folder(spark, "dwell").uri)
    return backfill(store, lines, assign_batches_by_arrival(lines))


def stream_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feeds and return the full-day dwell table."""
    store = DailyDwell(spark, allocate_scratch_folder(spark, "dwell").uri)
    _replay_into_store(store, _load_lines(spark, data_dir))
    return store.read()


def stream_ping_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feeds and count stored and late-arriving pings per feed and day."""
    store = PingArchive(spark, allocate_scratch_folder(spark, "pings").uri)
    _replay_into_store(store, _load_lines(spark, data_dir))
    return store.lateness()


def stream_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feeds and return each subscriber's last known position."""
    store = LastPositions(spark, allocate_scratch_folder(spark, "positions").uri)
    _replay_into_store(store, _load_lines(spark, data_dir))
    return store.read()


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "tower_lines")


def _replay_into_store(store: Store, lines: DataFrame) -> None:
    replay(lines, assign_batches_by_arrival(lines), partial(keep_current, store))
