"""Queries over free text."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from batchlens.analytics import text
from batchlens.incremental.store import assign_batches_by_hash
from batchlens.incremental.text import WordCounts
from batchlens.operators import sets
from batchlens.sources.scratch import allocate_scratch_folder
from batchlens.sources.tables import load_table
from batchlens.streaming.first_seen import append_new_lines, read_new_lines
from batchlens.streaming.replay import replay
from batchlens.streaming.runner import keep_current


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the text files into one row per word occurrence."""
    return text.tokenize(_load_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the text files."""
    return text.word_count(_load_lines(spark, data_dir))


def word_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by frequency and compute their cumulative share of all tokens."""
    return text.frequency_ranks(word_count(spark, data_dir))


def word_document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from words to documents, with term frequencies."""
    return text.document_index(load_table(spark, data_dir, "documents"))


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top ten keywords by TF-IDF."""
    return text.extract_keywords(load_table(spark, data_dir, "documents"))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lines of the text files."""
    return sets.deduplicate(_load_lines(spark, data_dir).select("line"))


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lines across the text files and documents."""
    documents = load_table(spark, data_dir, "documents")
    return sets.union_distinct(
        _load_lines(spark, data_dir).select("line"),
        documents.selectExpr(r"explode(split(text, '\n')) AS line"),
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the text files and return the final word counts."""
    lines = _load_lines(spark, data_dir)
    store = WordCounts(spark, allocate_scratch_folder(spark, "word-counts").uri)
    replay(lines, assign_batches_by_hash(lines), partial(keep_current, store))
    return store.read()


def stream_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming deduplication over the text files and return all emitted lines."""
    lines = _load_lines(spark, data_dir)
    path = allocate_scratch_folder(spark, "new-lines").uri
    replay(lines, assign_batches_by_hash(lines), partial(append_new_lines, path=path))
    return read_new_lines(spark, path)


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "text_lines")
