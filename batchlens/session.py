"""SparkSession setup for the CLI, and parallelism helpers that work with any session."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Results never depend on these settings, so the library works in any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str = "batchlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resource settings come from ``spark-submit``.

    In local mode, use one shuffle partition per core unless a count is explicitly configured.
    """
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def is_local(spark: SparkSession) -> bool:
    """Check whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def choose_task_count(spark: SparkSession, max_useful_tasks: float = math.inf) -> int:
    """Choose the task count for a stage that outputs far more rows than it reads.

    Adaptive query execution sizes a stage by its input, which would give such a stage too few
    tasks. Use the configured number of shuffle partitions, capped at ``max_useful_tasks``, but
    never less than one task per core.
    """
    return max(
        cores(spark),
        math.ceil(min(max_useful_tasks, int(spark.conf.get(SHUFFLE_PARTITIONS)))),
    )


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition expensive-to-process input by ``key`` if it has fewer partitions than cores."""
    min_partitions = cores(df.sparkSession)
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions, key)
    )
