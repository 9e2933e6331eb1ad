"""Per-station least-squares fit of annual temperature seasonality with a linear trend::

    temp = level + trend * t + c * cos(2 pi t) + s * sin(2 pi t)

The fit needs only means and covariances, so it takes one aggregation regardless of history length.
"""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.times import utc_day

# Time is measured in years of 365.25 days since this origin.
ORIGIN = datetime(2010, 1, 1, tzinfo=UTC)
YEAR_SECONDS = 31_557_600


def fit_seasonal_trend(readings: DataFrame) -> DataFrame:
    """Fit the model for each station with readings in all 12 calendar months.

    Returns ``(station, readings, level, trend, amplitude, rmse)``.
    """
    years = (F.unix_seconds("observed_at") - int(ORIGIN.timestamp())) / YEAR_SECONDS
    month = F.month(utc_day("observed_at"))
    terms = readings.withColumns({"t": years, "month": month}).selectExpr(
        "station",
        "month",
        "t",
        "cos(2 * pi() * t) c",
        "sin(2 * pi() * t) s",
        "double(temp) y",
    )
    term_pairs = combinations_with_replacement("tcsy", 2)
    moments = terms.groupBy("station").agg(
        F.expr("count(*) AS readings"),
        F.expr("bit_count(bit_or(shiftleft(1, month))) AS months"),
        *(F.expr(f"avg({a}) AS {a}") for a in "tcsy"),
        *(F.expr(f"covar_pop({a}, {b}) AS {a}{b}") for a, b in term_pairs),
    )
    # Apply Cramer's rule, starting with the cofactors of the symmetric (t, c, s) covariance matrix.
    cofactors = moments.where("months = 12").selectExpr(
        "*",
        "cc * ss - cs * cs AS k_tt",
        "ts * cs - tc * ss AS k_tc",
        "tc * cs - ts * cc AS k_ts",
        "tt * ss - ts * ts AS k_cc",
        "tc * ts - tt * cs AS k_cs",
        "tt * cc - tc * tc AS k_ss",
    )
    determinant = "tt * k_tt + tc * k_tc + ts * k_ts"
    coefficients = cofactors.selectExpr(
        "*",
        f"try_divide(k_tt * ty + k_tc * cy + k_ts * sy, {determinant}) AS trend",
        f"try_divide(k_tc * ty + k_cc * cy + k_cs * sy, {determinant}) AS cosine",
        f"try_divide(k_ts * ty + k_cs * cy + k_ss * sy, {determinant}) AS sine",
    )
    return coefficients.selectExpr(
        "station",
        "readings",
        "y - trend * t - cosine * c - sine * s AS level",
        "trend",
        "hypot(cosine, sine) AS amplitude",
        "sqrt(abs(yy - trend * ty - cosine * cy - sine * sy)) AS rmse",
    )
