"""Data quality reports for raw input files, using the validation rules of each consuming job."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.quality import REASON_COLUMN, get_rejected_lines
from batchlens.operators.sets import union_all
from batchlens.records.access_log import parse_access_log
from batchlens.records.integers import parse_integers
from batchlens.records.mail import parse_mail
from batchlens.records.tower import parse_pings
from batchlens.records.weather import parse_temperatures

PARSERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "access_log": parse_access_log,
    "tower_lines": parse_pings,
    "weather_lines": parse_temperatures,
    "number_lines": parse_integers,
    "mail_lines": parse_mail,
}


def file_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(source, file_name, total, accepted, rejected, repeats)`` for each input file.

    Each key of ``sources`` must be a key of ``PARSERS``.
    """
    return union_all(_source_report(source, lines) for source, lines in sources.items())


def rejected_lines(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(source, file_name, reason, line)`` for every rejected line."""
    return union_all(
        get_rejected_lines(PARSERS[source](lines)).select(
            F.lit(source).alias("source"), "*"
        )
        for source, lines in sources.items()
    )


def _source_report(source: str, lines: DataFrame) -> DataFrame:
    line_counts = lines.groupBy("file_name", "line").agg(F.count("*").alias("copies"))
    return (
        PARSERS[source](line_counts)
        .groupBy("file_name")
        .agg(
            F.expr("sum(copies) AS total"),
            F.expr(f"sum(if({REASON_COLUMN} IS NULL, copies, 0)) AS accepted"),
            F.expr("sum(copies - 1) AS repeats"),
        )
        .selectExpr(
            f"'{source}' AS source",
            "file_name",
            "total",
            "accepted",
            "total - accepted AS rejected",
            "repeats",
        )
    )
