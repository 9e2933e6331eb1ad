"""Data quality queries over the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.analytics import input_quality
from batchlens.operators import quality
from batchlens.sources.tables import load_table


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, rejects and duplicates per log, tower, weather, integer and mail file."""
    return input_quality.file_report(_load_sources(spark, data_dir))


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by source and reason."""
    return quality.reject_counts(
        input_quality.rejected_lines(_load_sources(spark, data_dir)), "source"
    )


def _load_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, data_dir, name) for name in input_quality.PARSERS}
