"""Stupid-backoff n-gram scores (Brants et al., 2007) from hash-partitioned count tables.

For each order, documents are exploded into n-grams, which are aggregated into a count table and
joined back. Each word then uses its longest n-gram with a nonzero count, and the log scores are
summed per document. No table is broadcast, pruned by frequency or collected in one place.

Documents are tokenized once and stored in blocks. A block emits each distinct n-gram once, as a
64-bit hash. The aggregation and join are salted by *slices* of a fixed number of blocks, so even
the most frequent word has few rows in any task. Within a slice, the n-grams of one hash range are
shuffled as an array, which takes half the bytes of one row per n-gram. A block therefore emits a
bounded number of rows regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from batchlens.llm.arrays import (
    limit_arrow_batch_size,
    list_array,
    pack_integers,
    unpack_integers,
)
from batchlens.llm.words import HashedWords, Words
from batchlens.operators.ordering import expand_runs
from batchlens.session import cores, setting, choose_task_count
from batchlens.sources.scratch import Snapshot, union_snapshots, materialize

# Target block size, in bytes of text.
BLOCK_BYTES = 4 * 2**20

# Number of blocks per slice, and number of hash ranges a slice has per block.
SLICE_BLOCKS = 256
RANGES_PER_BLOCK = 4

# Aggregating across slices uses more disk, so the hash ranges are split over this many passes.
PASSES = 2

# Keep this low: each block is stored as one large row, and a reader may load a whole file.
BLOCKS_PER_FILE = 8

_WHILE_COUNTING = {
    # Keep only the current pass's shuffle files on disk.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Let rows partitioned by cell be joined on (cell, ngram) without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Most n-grams occur once, so the first-level aggregation hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Joined rows are tiny, so allow more per batch. The byte limit still applies.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "200000",
}
_ROWS_PER_FILE = "spark.sql.files.maxRecordsPerFile"
_ROW_BYTES = 16
_MOST_PADDING = 64
_BLOCK = """block int, doc_ids array<bigint>, copies binary, lengths binary,
            vocabulary binary, words binary, n_words bigint"""

# Spark sorts an array much faster if its elements are declared non-nullable.
_NUMBERS = ArrayType(LongType(), containsNull=False)
_SENT = (
    StructType()
    .add("cell", LongType())
    .add("start", LongType())
    .add("ngrams", _NUMBERS)
    .add("counts", _NUMBERS)
)


class _Blocks(NamedTuple):
    """Materialized blocks, one per row. ``copies`` exceeds 1 only if deduplicated (``folded``)."""

    rows: DataFrame
    blocks: int
    words: int
    folded: bool


def stupid_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_backoffs, log_score, perplexity)`` per ``(doc_id, text)`` row.

    Counts come from all of ``corpus``, which has the same columns. Without a corpus, ``docs`` is
    scored leave-one-out, since a row's own n-grams would always match. A word's score is the count
    of its n-gram divided by the count of its context, times ``backoff`` for each context word
    dropped. An out-of-vocabulary word backs off once more, to a count of one. Scores use the
    natural logarithm.

    Tokenization splits on ASCII whitespace and preserves case. Null or blank text has no words, a
    score of 0 and null perplexity. Duplicate rows are each counted and scored, ids may be null, and
    other columns are ignored. Empty input returns no rows.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("the order must be at least 1 and the backoff lie in (0, 1]")
    spark = docs.sparkSession
    leave_out = corpus is None
    limit_arrow_batch_size(spark)
    with ExitStack() as stack:
        for key, value in _WHILE_COUNTING.items():
            stack.enter_context(setting(spark, key, value))
        doc_blocks = _partition_into_blocks(docs)
        corpus_blocks = doc_blocks if leave_out else _partition_into_blocks(corpus)
        ngram_counts = [
            part
            for n in range(order, 0, -1)
            for part in _lookup_ngram_counts(doc_blocks, corpus_blocks, n)
        ]
    num_blocks = doc_blocks.blocks
    total_words = corpus_blocks.words
    counts_by_block = _repartition_and_group(
        union_snapshots(ngram_counts).frame, "block", num_blocks
    )
    matches = (
        _repartition_and_group(doc_blocks.rows, "block", num_blocks)
        .cogroup(counts_by_block)
        .applyInArrow(
            lambda block, counts: _longest_matches(
                block, counts, order, total_words, leave_out
            ),
            "row bigint, doc_id bigint, copies bigint, ratios array<double>, backoffs array<int>",
        )
    )
    word_ratios = matches.select(
        "*", F.posexplode_outer("ratios").alias("place", "ratio")
    )
    backoffs = F.expr("nvl(backoffs[place], 0)")
    doc_scores = word_ratios.groupBy("row", "doc_id", "copies").agg(
        F.count("ratio").alias("n_words"),
        F.sum(backoffs).alias("n_backoffs"),
        F.sum(F.expr("ln(nvl(ratio, 1))") + backoffs * math.log(backoff)).alias(
            "log_score"
        ),
    )
    if doc_blocks.folded:
        doc_scores = expand_runs(
            doc_scores.withColumn("first", F.lit(0)), "first", "copies", "copy"
        )
    perplexity = F.exp(-F.try_divide("log_score", "n_words")).alias("perplexity")
    return doc_scores.select("doc_id", "n_words", "n_backoffs", "log_score", perplexity)


def _partition_into_blocks(docs: DataFrame) -> _Blocks:
    """Hash-partition rows into blocks, deduplicating first if duplicates would overflow a block."""
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    row_hash = F.xxhash64("doc_id", "text")
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    sizes_by_hash = docs.groupBy(row_hash).agg(
        F.max(row_bytes).alias("size"),
        (F.sum(row_bytes) - F.max(row_bytes)).alias("repeated"),
    )
    totals = sizes_by_hash.agg(
        F.sum("size"), F.sum("repeated"), F.max("repeated")
    ).first()
    size_bytes, duplicate_bytes, max_duplicate_bytes = (total or 0 for total in totals)
    should_deduplicate = max_duplicate_bytes > BLOCK_BYTES
    if should_deduplicate:
        docs = materialize(
            docs.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
        ).frame
    else:
        docs = docs.withColumn("copies", F.lit(1).cast("bigint"))
        size_bytes = size_bytes + duplicate_bytes
    num_blocks = max(math.ceil(size_bytes / BLOCK_BYTES), cores(docs.sparkSession))
    with_block_id = docs.withColumn(
        "block", F.pmod(row_hash, F.lit(num_blocks)).cast("int")
    )
    encoded = _repartition_and_group(with_block_id, "block", num_blocks).applyInArrow(
        _encode_block, _BLOCK
    )
    with setting(docs.sparkSession, _ROWS_PER_FILE, str(BLOCKS_PER_FILE)):
        snapshot = materialize(encoded, total=F.sum("n_words"))
    return _Blocks(
        snapshot.frame, num_blocks, snapshot.metrics["total"] or 0, should_deduplicate
    )


def _encode_block(rows: pa.Table) -> pa.Table:
    """Pack a block's documents into one row, dictionary-encoding words with its own vocabulary."""
    words = Words.of(rows["text"].combine_chunks())
    copies = rows["copies"].to_numpy()
    return pa.table(
        {
            "block": rows["block"][:1],
            "doc_ids": list_array(
                rows["doc_id"].combine_chunks(), np.array([len(rows)])
            ),
            "copies": [pack_integers(copies)],
            "lengths": [pack_integers(words.lengths)],
            "vocabulary": [pack_integers(words.distinct_hashes)],
            "words": [pack_integers(words.index)],
            "n_words": [words.lengths @ copies],
        }
    )


def _decode_block(block: pa.Table | pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """Decode a stored block into its words and the number of copies of each document."""
    vocabulary, index, lengths, copies = (
        unpack_integers(block[name][0].as_py())
        for name in ("vocabulary", "words", "lengths", "copies")
    )
    return HashedWords(pa.array(vocabulary), index, lengths), copies


def _repartition_and_group(frame: DataFrame, key: str, num_groups: int) -> GroupedData:
    return frame.repartition(
        choose_task_count(frame.sparkSession, num_groups), key
    ).groupBy(key)


def _lookup_ngram_counts(
    doc_blocks: _Blocks, corpus_blocks: _Blocks, n: int
) -> Iterator[Snapshot]:
    """Yield ``(block, start, counts, n)``, counting each block's n-grams outside that block.

    Distinct n-grams are indexed in hash order. Any not covered by a row have a count of 0.
    """
    num_blocks = max(doc_blocks.blocks, corpus_blocks.blocks)
    is_sliced = num_blocks > SLICE_BLOCKS
    num_ranges = RANGES_PER_BLOCK * min(num_blocks, SLICE_BLOCKS)
    num_passes = PASSES if is_sliced else 1
    ngrams = doc_blocks.rows.mapInArrow(partial(_explode_ngrams, n, num_ranges), _SENT)
    if corpus_blocks is not doc_blocks:
        corpus_ngrams = corpus_blocks.rows.mapInArrow(
            partial(_explode_ngrams, n, num_ranges), _SENT
        )
        ngrams = ngrams.union(corpus_ngrams.withColumn("start", F.lit(-1)))
    for pass_idx in range(num_passes):
        # A block has several times fewer distinct unigrams than higher-order n-grams.
        num_partitions = max(
            num_blocks // num_passes // (4 if n == 1 else 1), cores(ngrams.sparkSession)
        )
        partitioned = ngrams.where(F.col("cell") % num_passes == pass_idx).repartition(
            num_partitions, "cell"
        )
        counts = _join_counts(
            partitioned, corpus_blocks is doc_blocks, is_sliced, num_partitions
        )
        packed = counts.mapInArrow(
            _pack_count_runs, "block int, start bigint, counts array<bigint>"
        )
        yield materialize(packed.withColumn("n", F.lit(n)))


def _join_counts(
    partitioned: DataFrame, leave_out: bool, is_sliced: bool, num_partitions: int
) -> DataFrame:
    """Join n-grams to their counts outside the block, returning ``(place, elsewhere)``.

    Rows from a separate corpus have a negative ``start``. The count table and the join need the
    same columns, so Spark reuses one shuffle exchange for both.
    """
    is_corpus_row = F.col("start") < (2**63 - 1 if leave_out else 0)
    ngrams = partitioned.select(
        "*", F.posexplode_outer("ngrams").alias("entry", "ngram")
    )
    ngrams = ngrams.withColumn(
        "own", F.when(is_corpus_row, F.expr("counts[entry]")).otherwise(0)
    )
    if leave_out and not is_sliced:
        counts = _count_repeated_ngrams(partitioned, is_corpus_row)
    else:
        counts = ngrams.groupBy("cell", "ngram").agg(F.sum("own").alias("total"))
    if is_sliced:
        # With the session's fixed number of partitions, a task's sort would grow with the corpus.
        global_total = F.sum("total").over(Window.partitionBy("ngram"))
        counts = counts.repartition(num_partitions, "ngram").withColumn(
            "total", global_total
        )
    # In leave-one-out scoring, an n-gram that occurs only once can never match.
    filtered_counts = counts.where(F.col("total") > int(leave_out)).hint("shuffle_hash")
    joined = ngrams.join(filtered_counts, ["cell", "ngram"]).where("total > own")
    return joined.selectExpr(
        "if(start < 0, -1, start + entry) place", "total - own AS elsewhere"
    )


def _count_repeated_ngrams(partitioned: DataFrame, is_corpus_row: Column) -> DataFrame:
    """Return ``(cell, ngram, total)`` for the n-grams that occur more than once in their cell.

    Only occurrences after the first are summed, which keeps the many singletons out of the hash
    table. These are the repeats within a block plus the adjacent duplicates in the sorted cell.
    """
    collected = F.collect_list(F.when(is_corpus_row, F.struct("ngrams", "counts")))
    ngrams = F.flatten(collected["ngrams"])
    cells = partitioned.groupBy("cell").agg(
        F.concat(ngrams, F.sort_array(ngrams)).alias("twice"),
        F.flatten(collected["counts"]).alias("counts"),
    )
    repeat_count = "if(entry < size(counts), counts[entry] - 1, int(ngram = get(twice, entry + 1)))"
    return (
        cells.select("*", F.posexplode_outer("twice").alias("entry", "ngram"))
        .selectExpr("cell", "ngram", f"{repeat_count} AS further")
        .where("further > 0")
        .groupBy("cell", "ngram")
        .agg(F.expr("1 + sum(further) AS total"))
    )


def _explode_ngrams(
    n: int, ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and counts, one row per ``cell`` (slice, hash range)."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        (words, copies), block_id = _decode_block(block), block["block"][0].as_py()
        hashes = words.ngrams(n)
        has_ngram = words.places >= n - 1
        ngrams, counts = np.unique(hashes[has_ngram], return_counts=True)
        duplicate_idx = np.flatnonzero(has_ngram & np.repeat(copies > 1, words.lengths))
        extra_copies = copies[words.owners[duplicate_idx]] - 1
        np.add.at(counts, np.searchsorted(ngrams, hashes[duplicate_idx]), extra_copies)
        range_ids = ((ngrams >> 32) * np.uint64(ranges) >> 32).view(np.int64)
        starts = np.flatnonzero(_run_start_mask(range_ids))
        lengths = np.diff(starts, append=len(ngrams))
        yield pa.record_batch(
            {
                "cell": block_id // SLICE_BLOCKS * ranges + range_ids[starts],
                "start": block_id << 32 | starts,
                "ngrams": list_array(ngrams.view(np.int64), lengths),
                "counts": list_array(counts, lengths),
            }
        )


def _pack_count_runs(answers: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the counts at nearby positions into arrays, padding the gaps with zeros."""
    for batch in answers:
        doc_rows = batch.filter(pc.greater_equal(batch["place"], 0))
        positions = doc_rows["place"].to_numpy()
        deltas = np.diff(positions, prepend=positions[:1])
        is_start = (deltas <= 0) | (deltas > _MOST_PADDING)
        offsets = np.where(is_start, 1, deltas).cumsum() - 1
        counts = np.zeros(offsets.max(initial=-1) + 1, np.int64)
        counts[offsets] = doc_rows["elsewhere"].to_numpy()
        block, start = np.divmod(positions[is_start], 2**32)
        runs = list_array(counts, np.diff(offsets[is_start], append=len(counts)))
        yield pa.record_batch(
            {"block": block.astype(np.int32), "start": start, "counts": runs}
        )


def _longest_matches(
    block: pa.Table, ngram_counts: pa.Table, order: int, total: int, leave_out: bool
) -> pa.Table:
    """Return the count ratio and number of backoffs for each word's longest matching n-gram."""
    words, copies = _decode_block(block)
    context_counts = np.maximum(total - leave_out * words.lengths, 1)[words.owners]
    ratio = 1 / context_counts
    matched_order = np.zeros(len(context_counts), np.int32)
    external_counts = np.zeros((order, len(context_counts)), np.int64)
    for n, start, run in zip(
        *(ngram_counts[name].to_numpy() for name in ("n", "start", "counts"))
    ):
        external_counts[n - 1, start : start + len(run)] += run
    for n in range(1, order + 1):
        counts = _counts_at_words(
            words, n, external_counts[n - 1], copies if leave_out else None
        )
        seen = counts > 0
        np.divide(counts, context_counts, out=ratio, where=seen)
        matched_order[seen] = n
        context_counts = np.roll(counts, 1)
    backoffs = np.minimum(words.places + 1, order).astype(np.int32) - matched_order
    return pa.table(
        {
            "row": block["block"][0].as_py() << 32 | np.arange(len(copies)),
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "copies": copies,
            "ratios": list_array(ratio, words.lengths),
            "backoffs": list_array(backoffs, words.lengths),
        }
    )


def _counts_at_words(
    words: Words, n: int, external_counts: np.ndarray, copies: np.ndarray | None
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, given the counts per distinct n-gram.

    If per-document ``copies`` are given, occurrences in the block's other rows are also counted.
    """
    ends, is_start = _argsort_by_hash(
        words.ngrams(n), np.flatnonzero(words.places >= n - 1)
    )
    counts = np.zeros(len(words.index), np.int64)
    occurrences = _run_lengths(is_start)
    counts[ends] = np.repeat(external_counts[: len(occurrences)], occurrences)
    if copies is not None:
        if copies.max() == 1:
            is_repeated = ~(is_start & np.roll(is_start, -1))
            ends = ends[is_repeated]
            is_start = is_start[is_repeated]
        doc_idx = words.owners[ends]
        starts = np.flatnonzero(is_start)
        block_counts = np.repeat(
            np.add.reduceat(copies[doc_idx], starts), _run_lengths(is_start)
        )
        in_doc_counts = _run_lengths(is_start | _run_start_mask(doc_idx))
        counts[ends] += block_counts - np.repeat(in_doc_counts, in_doc_counts)
    return counts


def _argsort_by_hash(
    hashes: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``ends`` sorted by (hash, position), and a mask of each hash's first occurrence.

    Sorting values is much faster than argsort, so first try packing positions into the low bits of
    the hashes.
    """
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    ends = (
        np.sort(hashes[ends] & ~position_mask | ends.view(np.uint64)) & position_mask
    ).view(np.int64)
    sorted_hashes = hashes[ends]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        ends = ends[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[ends]
    return ends, _run_start_mask(sorted_hashes)


def _run_lengths(is_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
