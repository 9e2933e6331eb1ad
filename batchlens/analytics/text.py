"""Word counts, keywords and inverted indexes."""

from __future__ import annotations

import math
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.text import words
from batchlens.operators import joins
from batchlens.operators.lists import concat_segments, collect_sorted_lists
from batchlens.operators.ordering import running_totals
from batchlens.operators.ranking import top_k
from batchlens.session import cores
from batchlens.sources.scratch import Snapshot, materialize

# A segment of a posting list covers 2 ** 14 consecutive document ids.
POSTING_SEGMENT_BITS = 14

# Target text size per task. The per-document word counts use many times this much memory.
TASK_TEXT_BYTES = 8 * 2**20

# Measured size of a (word, count) row, excluding the bytes of the word itself.
_HOLDER_BYTES = 32


class _Corpus(NamedTuple):
    """``(doc_id, text)`` rows, id statistics, and the task count needed to aggregate in memory."""

    rows: DataFrame
    ids: int
    share_ids: bool
    tasks: int

    @classmethod
    def of(cls, documents: DataFrame) -> _Corpus:
        df = documents.select("doc_id", "text")
        row_count, id_count, text_bytes = df.selectExpr(
            "count(*)",
            "count(DISTINCT struct(doc_id))",
            "coalesce(sum(octet_length(text)), 0)",
        ).first()
        num_tasks = max(math.ceil(text_bytes / TASK_TEXT_BYTES), cores(df.sparkSession))
        return cls(df, id_count, row_count > id_count, num_tasks)


def tokenize(lines: DataFrame, text: str = "line") -> DataFrame:
    """Return one ``word`` row per token, preserving case and punctuation (``a`` != ``a,``)."""
    return lines.select(F.explode(words(text)).alias("word"))


def word_count(lines: DataFrame, text: str = "line") -> DataFrame:
    """Count the occurrences of each distinct word, returning ``(word, n)``."""
    return tokenize(lines, text).groupBy("word").agg(F.count("*").alias("n"))


def frequency_ranks(counts: DataFrame) -> DataFrame:
    """Add a ``rank`` by descending frequency and the cumulative ``coverage`` to word counts."""
    ranked = running_totals(
        counts, [F.desc("n"), "word"], rank=F.lit(1), covered=F.col("n")
    )
    coverage = F.try_divide("covered", F.lit(ranked.metrics["covered"]))
    return ranked.frame.select("word", "n", "rank", coverage.alias("coverage"))


def extract_keywords(documents: DataFrame, k: int = 10) -> DataFrame:
    """Return each document's top ``k`` words by TF-IDF as ``(doc_id, rank, word, n, docs, score)``.

    A word that occurs ``n`` times in a document, and in ``docs`` of the ``D`` documents with at
    least one word, scores ``(1 + ln n) * ln(D / docs)``. Ties are broken by ``word``, ascending.
    """
    corpus = _Corpus.of(documents)
    term_freqs = (
        corpus.rows.repartition(corpus.tasks, "doc_id")
        .select("doc_id", F.posexplode(words("text")).alias("place", "word"))
        .groupBy("doc_id", "word")
        .agg(F.count("*").alias("n"), F.min("place").alias("place"))
    )
    distinct_words = F.posexplode(F.array_distinct(words("text"))).alias(
        "place", "word"
    )
    terms = term_freqs if corpus.share_ids else corpus.rows.select(distinct_words)
    counts = terms.groupBy("word").agg(
        F.expr("count(*) docs"), F.expr("count_if(place = 0) opens")
    )
    # Sort by docs before writing so that range filters on it can skip non-matching pages.
    doc_freqs = materialize(
        counts.sortWithinPartitions("docs"),
        documents=F.expr("coalesce(sum(opens), 0)"),
        **_vocabulary_sizes(corpus.ids),
    ).select("word", "docs")
    score = (1 + F.ln("n")) * F.ln(doc_freqs.metrics["documents"] / F.col("docs"))
    order = [F.desc("score"), "word"]
    if joins.can_broadcast(doc_freqs):
        term_stats = joins.lookup_join(term_freqs, doc_freqs, ["word"], load="docs")
    else:
        # Shuffle only each document's top k common words, plus all of its rare words.
        common_words, min_docs = _select_broadcast_vocabulary(doc_freqs, corpus.ids)
        scored = joins.lookup_join(
            term_freqs, common_words, ["word"], "left", load="docs"
        )
        scored = scored.withColumns(
            {"score": score, "rare": F.expr("if(docs IS NULL, word, NULL)")}
        )
        term_stats = _fill_rare_doc_frequencies(
            top_k(scored, ["doc_id", "rare"], order, k), doc_freqs, min_docs
        )
    keywords = top_k(term_stats.withColumn("score", score), ["doc_id"], order, k)
    return keywords.select("doc_id", "rank", "word", "n", "docs", "score")


def _vocabulary_sizes(ids: int) -> dict[str, Column]:
    """Build aggregates for the vocabulary's size in bytes at each power-of-two minimum ``docs``."""
    row_bytes = f"octet_length(word) + {_HOLDER_BYTES}"
    return {
        f"bytes_from_{min_docs}": F.expr(f"sum(if(docs >= {min_docs}, {row_bytes}, 0))")
        for min_docs in _powers_of_two(ids)
    }


def _select_broadcast_vocabulary(doc_freqs: Snapshot, ids: int) -> tuple[Snapshot, int]:
    """Return the largest broadcastable vocabulary and its power-of-two minimum ``docs``."""
    for min_docs in _powers_of_two(ids):
        size_bytes = doc_freqs.metrics[f"bytes_from_{min_docs}"] or 0
        common_words = replace(
            doc_freqs.where(F.col("docs") >= min_docs), bytes=size_bytes
        )
        if joins.can_broadcast(common_words):
            break
    return common_words, min_docs


def _fill_rare_doc_frequencies(
    candidates: DataFrame, doc_freqs: Snapshot, min_docs: int
) -> DataFrame:
    """Fill in ``docs`` for the ``rare`` words, which occur in fewer than ``min_docs`` documents.

    Words in only one document need no lookup entry. To avoid skew, rows for common words use a
    join key derived from ``doc_id``. That key contains a space, so it never matches a word.
    """
    join_key = "coalesce(rare, concat_ws(' ', '', doc_id)) AS key"
    keyed = candidates.selectExpr(
        "doc_id", "n", "docs", "if(rare IS NULL, word, NULL) word", join_key
    )
    multi_doc_words = doc_freqs.where("docs > 1").rename(word="key", docs="held")
    load = (
        min_docs
        if min_docs <= joins.LOOKUP_SLICE_ROWS
        else f"if(held < {min_docs}, held, 0)"
    )
    joined = joins.lookup_join(keyed, multi_doc_words, ["key"], "left", load)
    return joined.selectExpr(
        "doc_id", "coalesce(word, key) AS word", "n", "coalesce(docs, held, 1) AS docs"
    )


def _powers_of_two(limit: int) -> list[int]:
    """Return the powers of two from 1 through the first one greater than ``limit``."""
    return [2**exponent for exponent in range(limit.bit_length() + 1)]


def inverted_index(
    pairs: DataFrame, key: str = "key", value: str = "value", segments: bool = False
) -> DataFrame:
    """Return ``(value, entries)``, with the keys of each value's rows sorted and comma-separated.

    With ``segments``, very long lists stay split across rows, ordered by a ``segment`` column.
    """
    return collect_sorted_lists(pairs, value, F.col(key), ",", segments)


def posting_segments(documents: DataFrame) -> DataFrame:
    """Build the document index by ``doc_id`` range, as ``(word, segment, docs, n, postings)``.

    Row size is bounded regardless of corpus size, so use this format to store very large indexes.
    """
    local_segments, segment_bits = _build_local_segments(documents)
    segment = F.shiftright("segment", POSTING_SEGMENT_BITS - segment_bits).alias(
        "whole"
    )
    return merge_segments(local_segments, segment).withColumnRenamed("whole", "segment")


def document_index(documents: DataFrame) -> DataFrame:
    """Return ``(word, docs, n, postings)``, with ``doc_id:occurrences`` per matching document."""
    local_segments, _ = _build_local_segments(documents)
    return merge_segments(local_segments)


def merge_segments(segments: DataFrame, *within: Column) -> DataFrame:
    """Merge :func:`posting_segments` into a document index, grouped by word and ``within``."""
    return segments.groupBy("word", *within).agg(
        F.sum("docs").alias("docs"),
        F.sum("n").alias("n"),
        concat_segments("postings", ",").alias("postings"),
    )


def _build_local_segments(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return posting segments of ``2 ** segment_bits`` ids each, along with ``segment_bits``.

    Segments are sized so that their text fits in one task. Each task counts, sorts and formats
    its postings locally, so only completed lists are shuffled.
    """
    corpus = _Corpus.of(documents)
    segment_bits = min(
        POSTING_SEGMENT_BITS, (corpus.ids // (2 * corpus.tasks)).bit_length()
    )
    term_freqs = (
        corpus.rows.withColumn("segment", F.shiftright("doc_id", segment_bits))
        .repartitionByRange(corpus.tasks, "segment")
        .select("segment", "doc_id", F.explode(words("text")).alias("word"))
        .groupBy("word", "segment", "doc_id")
        .agg(F.count("*").alias("n"))
    )
    entry = F.concat_ws(":", "doc_id", "n").alias("entry")
    postings = F.sort_array(F.collect_list(F.struct("doc_id", entry)))["entry"]
    local_segments = term_freqs.groupBy("word", "segment").agg(
        F.count("*").alias("docs"),
        F.sum("n").alias("n"),
        F.array_join(postings, ",").alias("postings"),
    )
    return local_segments, segment_bits
