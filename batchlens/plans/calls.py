"""Queries over call records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.analytics import calls
from batchlens.analytics.text import inverted_index
from batchlens.records.calls import parse_valid_calls
from batchlens.sources.tables import load_table
from batchlens.sources.text import split_key_value


def caller_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each callee to all of its callers."""
    pairs = split_key_value(load_table(spark, data_dir, "call_lines"), " ")
    return inverted_index(pairs).toDF("callee", "callers")


def top_callers_per_callee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each callee's three most frequent callers and their share of its calls."""
    return calls.top_callers(_load_calls(spark, data_dir))


def contact_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five non-neighbours with the most mutual contacts for each phone number."""
    return calls.contact_suggestions(_load_calls(spark, data_dir))


def call_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that each phone number belongs to in the call graph."""
    return calls.triangles(_load_calls(spark, data_dir))


def call_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each phone number's PageRank in the call graph, to within 1%."""
    return calls.compute_pagerank(_load_calls(spark, data_dir))


def call_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phone number's hop distance from the caller with the most distinct callees."""
    return calls.hop_distances(_load_calls(spark, data_dir))


def call_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each phone number to a community in the call graph."""
    return calls.detect_communities(_load_calls(spark, data_dir))


def _load_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_calls(load_table(spark, data_dir, "call_lines"))
