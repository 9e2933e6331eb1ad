"""Forecast hourly ping counts per cell for a target day from the preceding days.

Each cell's load is modelled as a mixture of a few daily patterns (e.g. residential, office, road)
plus noise. The patterns are the principal components of all cells' mean daily profiles. Each
component is shrunk to the fraction that persists across days among cells of the same order of
magnitude, so low-traffic cells rely on network-wide patterns and high-traffic cells on their own
history.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.times import DAY, HOUR, hour_of_day, period_number
from batchlens.sources.scratch import materialize

# Days with less than this fraction of the typical daily ping count are treated as incomplete.
MIN_DAY_SHARE = 0.25

_HOURS_PER_DAY = DAY // HOUR

# Cells are bucketed by the number of digits in their ping count, which never exceeds this.
_NUM_SIZE_BUCKETS = 20


def forecast_load(pings: DataFrame, day: date) -> DataFrame:
    """Forecast every hour of ``day`` for each previously seen position.

    Returns ``(position, hour_start, pings, predicted)``. ``pings`` is the actual deduplicated
    count, or 0 for a future day. ``predicted`` is non-negative and uses only data before ``day``.
    """
    target_day = (day - date(1970, 1, 1)).days
    hourly_counts = F.array(
        *(F.count_if(F.col("hour") == hour) for hour in range(_HOURS_PER_DAY))
    )
    loads = materialize(
        pings.select("imsi", "position", "ts")
        .distinct()
        .select(
            "position",
            period_number("ts", DAY).alias("day"),
            hour_of_day("ts").alias("hour"),
        )
        .where(F.col("day") <= target_day)
        .groupBy("position", "day")
        .agg(hourly_counts.alias("load"), F.count("*").alias("pings"))
    ).frame
    history = loads.where(F.col("day") < target_day)
    days = _select_training_days(history)
    flagged = history.withColumn("counts", F.col("day").isin(days).cast("int"))
    hourly_totals = (
        F.expr(f"sum(counts * load[{hour}])") for hour in range(_HOURS_PER_DAY)
    )
    cells = flagged.groupBy("position").agg(
        F.array(*hourly_totals).alias("total"),
        F.expr("sum(counts * pings) + 1 AS level"),
        F.expr("int(log10(sum(counts * pings) + 1)) AS size"),
    )
    weights = _fit_weights(
        cells, flagged.where("counts = 1").join(cells, "position"), len(days)
    )

    actuals = loads.where(F.col("day") == target_day).select("position", "load")
    forecast = "aggregate(zip_with(total, weights, (n, w) -> n * w), 0D, (sum, term) -> sum + term)"
    return (
        cells.join(actuals, "position", "left")
        .join(F.broadcast(weights), "size")
        .selectExpr(
            "position",
            f"timestamp_seconds({target_day * DAY}L + hour * {HOUR}) AS hour_start",
            "nvl(load[hour], 0) AS pings",
            f"greatest(round({forecast}, 6), 0D) AS predicted",
        )
    )


def _select_training_days(history: DataFrame) -> list[int]:
    """Return the training days, excluding sparse ones such as those caused by misdated pings."""
    daily_totals = history.groupBy("day").sum("pings").toArrow()
    days, pings = (column.to_numpy() for column in daily_totals.columns)
    typical_count = np.average(pings, weights=pings.astype(float)) if len(days) else 0
    return days[pings >= MIN_DAY_SHARE * typical_count].tolist()


def _fit_weights(cells: DataFrame, cell_days: DataFrame, num_days: int) -> DataFrame:
    """Return ``(size, hour, weights)``: each hour's coefficients on a cell's past hourly totals."""
    total_scatter = _compute_scatter_matrices(cells, "total")
    daily_scatter = _compute_scatter_matrices(cell_days, "load")
    components = np.linalg.eigh(total_scatter.sum(axis=0)).eigenvectors
    total_power, daily_power = (
        (scatter @ components * components).sum(axis=1)
        for scatter in (total_scatter, daily_scatter)
    )
    # A squared total has same-day terms, which include noise, and cross-day terms. Keep the latter.
    signal_power = (
        (total_power - daily_power) * num_days / (num_days - 1)
        if num_days > 1
        else total_power
    )
    shrinkage = np.clip(signal_power / (total_power + 1e-9), 0, 1)
    weights = components * shrinkage[:, None, :] @ components.T / max(num_days, 1)
    rows = [
        (*key, weights[key].tolist())
        for key in np.ndindex(_NUM_SIZE_BUCKETS, _HOURS_PER_DAY)
    ]
    return cells.sparkSession.createDataFrame(
        rows, "size int, hour int, weights array<double>"
    )


def _compute_scatter_matrices(df: DataFrame, load_col: str) -> np.ndarray:
    """Return an hour-by-hour scatter matrix per ``size``, scaled to equalize noise across cells."""
    exploded = df.selectExpr(
        "size", "level", load_col, f"posexplode({load_col}) AS (hour, ours)"
    )
    hour_pairs = exploded.selectExpr("*", f"posexplode({load_col}) AS (other, theirs)")
    sums = hour_pairs.groupBy("size", "hour", "other").agg(
        F.expr("sum(ours / level * theirs)")
    )
    *indices, values = (column.to_numpy() for column in sums.toArrow().columns)
    scatter = np.zeros((_NUM_SIZE_BUCKETS, _HOURS_PER_DAY, _HOURS_PER_DAY))
    scatter[tuple(indices)] = values
    return scatter
