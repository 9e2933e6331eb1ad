"""Jobs that process lines of text."""

from __future__ import annotations

from pyspark.sql import SparkSession

from batchlens.analytics import text
from batchlens.jobs.registry import job
from batchlens.operators.lists import check_list_sizes
from batchlens.operators.sets import deduplicate
from batchlens.sources.scratch import materialize
from batchlens.sources.sinks import (
    FAIL_IF_EXISTS,
    REPLACE,
    write_delimited,
    write_table,
)
from batchlens.sources.tables import SCHEMAS
from batchlens.sources.text import Paths, listed, scan_key_value, scan_lines


@job
def word_count(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Count the words in text files.

    Writes tab-separated (word, count) pairs. Fails if the output directory exists.
    """
    write_delimited(
        text.word_count(scan_lines(spark, inputs)), output, mode=FAIL_IF_EXISTS
    )


@job
def distinct_lines(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Merge text files and deduplicate their lines."""
    write_delimited(
        deduplicate(scan_lines(spark, inputs).select("line")), output, mode=REPLACE
    )


@job
def caller_index(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    sep: str = " ",
    segments: bool = False,
) -> None:
    """Build an inverted index of callers by callee from "caller callee" lines.

    Writes tab-separated (callee, callers) rows, or (callee, segment number, callers) with segments.
    Without segments, fails before writing anything if a list is too long for one line.
    """
    calls = scan_key_value(spark, inputs, sep)
    if not segments:
        check_list_sizes(calls, "value", "key")
    write_delimited(text.inverted_index(calls, segments=segments), output, mode=REPLACE)


@job
def word_document_index(
    spark: SparkSession, inputs: Paths, output: str, *, segments: bool = False
) -> None:
    """Build an inverted index of Parquet (doc_id, text) documents, as a Parquet table.

    Without segments, fails before writing anything if a posting list is too long for one row.
    """
    documents = spark.read.schema(SCHEMAS["documents"]).parquet(*listed(inputs))
    index = text.posting_segments(documents)
    if not segments:
        materialized_index = materialize(index).frame
        check_list_sizes(materialized_index, "word", "postings")
        index = text.merge_segments(materialized_index)
    write_table(index, output, mode=REPLACE)
