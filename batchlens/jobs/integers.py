"""Jobs that sort files of integers. The output is globally sorted when read in file name order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from batchlens.analytics import integers
from batchlens.jobs.registry import RejectCounts, job
from batchlens.operators.quality import accepted, audit
from batchlens.records.integers import NUM_FMT, parse_integers
from batchlens.sources.sinks import REPLACE, write_delimited
from batchlens.sources.text import Paths, scan_lines


@job
def sorted_distinct_integers(
    spark: SparkSession, inputs: Paths, output: str, *, strict: bool = False
) -> RejectCounts:
    """Write the distinct integers from text files in ascending order."""
    return _run_sort_job(spark, inputs, output, strict, integers.sorted_distinct)


@job
def number_ascending(
    spark: SparkSession, inputs: Paths, output: str, *, strict: bool = False
) -> RejectCounts:
    """Write all integers in ascending order as tab-separated (row number, value) pairs."""
    return _run_sort_job(spark, inputs, output, strict, integers.number_ascending)


@job
def number_descending(
    spark: SparkSession, inputs: Paths, output: str, *, strict: bool = False
) -> RejectCounts:
    """Write all integers in descending order as tab-separated (row number, value) pairs."""
    return _run_sort_job(spark, inputs, output, strict, integers.number_descending)


def _run_sort_job(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    strict: bool,
    transform: Callable[[DataFrame], DataFrame],
) -> RejectCounts:
    parsed = parse_integers(scan_lines(spark, inputs))
    reject_counts = {NUM_FMT: 0} | audit(parsed, strict)
    result = transform(accepted(parsed))
    write_delimited(result.orderBy(result.columns[0]), output, mode=REPLACE)
    return reject_counts
