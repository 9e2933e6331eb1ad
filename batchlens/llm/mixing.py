"""Mix sources using weights that vary over training, with DataFrame functions only.

Training runs from time 0 to time 1. The integral of a source's weight determines how many words it
supplies, and the integral up to a given time determines how many are due by then. Each source's
documents are shuffled and repeated in that order for multiple epochs. Each copy is scheduled at the
time its middle word is due, and its position is the number of words due from all sources at that
time. In the last, partial epoch, documents around the cutoff are selected to best fit the target.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.words import WORD_PATTERN
from batchlens.operators.joins import can_broadcast
from batchlens.operators.ordering import running_totals
from batchlens.sources.scratch import Snapshot, materialize

# Maximum documents per source in one join slice, which limits skew from large sources.
SLICE_ROWS = 100_000

# Number of documents on each side of the last epoch's cutoff that are selected individually.
SINGLE_LOTS = 5

_FILE_NUMBERS = r"/part-([0-9]+)[^/]*$", r"[.-]c([0-9]+)\.[^/-]*$"


@dataclass(frozen=True)
class Schedule:
    """A piecewise linear schedule through ``weights``, evenly spaced from time 0 to 1."""

    weights: Sequence[float]

    def __post_init__(self) -> None:
        if len(self.weights) < 2 or not all(
            0 <= weight < math.inf for weight in self.weights
        ):
            raise ValueError(
                f"a schedule needs two or more weights, none negative: {self.weights}"
            )

    @property
    def mean(self) -> float:
        """The integral of the weight over the full training run."""
        return sum(w0 + w1 for w0, w1 in pairwise(self.weights)) / 2 * self._step

    def share_due(self, time: Column) -> Column:
        """Return the cumulative fraction of the source's words due by ``time``."""
        area = F.lit(0.0)
        for segment, (w0, w1) in enumerate(pairwise(self.weights)):
            progress = _clamp(time / self._step - segment, 1.0)
            area += progress * (w0 + (w1 - w0) / 2 * progress)
        return area * self._step / self.mean

    def time_due(self, share: Column) -> Column:
        """Return the earliest time by which ``share`` is due (the inverse of :meth:`share_due`)."""
        area = share * self.mean / self._step
        cum_area = 0.0
        time = F.lit(0.0)
        for segment, (w0, w1) in enumerate(pairwise(self.weights)):
            if w0 + w1:
                excess = _clamp(area - cum_area, (w0 + w1) / 2)
                weight = F.sqrt(F.greatest(w0**2 + 2 * (w1 - w0) * excess, F.lit(0.0)))
                time = F.when(
                    area > cum_area, segment + 2 * excess / (w0 + weight)
                ).otherwise(time)
                cum_area += (w0 + w1) / 2
        return time * self._step

    @property
    def _step(self) -> float:
        return 1 / (len(self.weights) - 1)


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a mixture of sources.

    ``plan`` has columns ``(doc_id, source, digest, rows, size, source_size, target, taken,
    positions)``. Each plan row represents ``rows`` duplicate input rows. ``target`` is the source's
    target word count, ``taken`` is the number of words each input row supplies, and ``positions``
    lists the training positions of its copies.
    """

    plan: DataFrame

    def arrange(self, docs: DataFrame, position: str | None = None) -> DataFrame:
        """Return one row of ``docs`` per sampled copy, range-sorted by training position.

        If ``position`` is given, the position is included in a column with that name.
        """
        copies = self.plan.select(
            _document_key(F.col("digest")), F.explode("positions").alias("position")
        )
        keyed_docs = docs.select(
            _document_key(F.xxhash64("text")), F.struct(docs["*"]).alias("row")
        )
        joined = keyed_docs.join(_broadcast_if_small(materialize(copies)), "key")
        return _flatten_row(
            joined.orderBy("position", "key"), position, F.col("position")
        )


def mix_sources(
    docs: DataFrame,
    schedules: Mapping[str | None, Schedule] | Sequence[Schedule],
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``(doc_id, source, text)`` rows with ``budget`` times their total word count.

    ``schedules`` is either a mapping by source, where unlisted sources supply nothing, or a list
    assigned round-robin to the sources in code point order, nulls last. Each source's target is
    capped at ``max_epochs`` times its word count, and the shortfall is redistributed to the other
    sources by weight. Documents are never truncated, and within a source their copy counts differ
    by at most one.

    Null or blank texts have size 0 and are never sampled. Duplicate rows (same ID, source and text,
    compared null-safely) each count and are sampled together. Other columns are ignored, and empty
    input produces an empty plan.
    """
    if not (0 <= budget < math.inf and 0 < max_epochs < math.inf and schedules):
        raise ValueError(
            "there must be a schedule, a finite budget and a positive max_epochs"
        )
    schedule_list = list(
        schedules.values() if isinstance(schedules, Mapping) else schedules
    )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    grouped_docs = docs.groupBy("doc_id", "source", F.xxhash64("text").alias("digest"))
    doc_sizes = grouped_docs.agg(
        F.count("*").alias("rows"), F.sum(word_count).alias("words")
    )
    sort_keys = ["source", F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "digest"]
    increments = {"end": F.col("words"), "row": F.lit(1)}
    doc_offsets = running_totals(
        materialize(doc_sizes).frame, sort_keys, **increments
    ).frame

    source_totals = doc_offsets.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.min("row").alias("first_row"),
        F.max("row").alias("last_row"),
        F.min(F.col("end") - F.col("words")).alias("source_start"),
        F.expr(
            f"sequence(min(row) DIV {SLICE_ROWS}, max(row) DIV {SLICE_ROWS}) AS slices"
        ),
    )
    sources = _assign_schedule_ids(materialize(source_totals).frame, schedules)
    sources = sources.withColumns(
        {
            "weight": _by_schedule(
                schedule_list, lambda schedule: F.lit(schedule.mean)
            ),
            "most": F.col("source_size") * float(max_epochs),
        }
    )
    scale = _words_per_weight(sources, budget)
    target_sums = (
        F.expr(f"sum(if(schedule = {i}, target, 0))") for i in range(len(schedule_list))
    )
    targets = materialize(
        sources.withColumn("target", F.least("most", F.col("weight") * scale)),
        **{f"due_{i}": target_sum for i, target_sum in enumerate(target_sums)},
    )
    word_targets = [
        targets.metrics[f"due_{i}"] or 0.0 for i in range(len(schedule_list))
    ]
    return Mix(
        _assign_copy_positions(
            _with_last_epoch(doc_offsets, targets), schedule_list, word_targets
        )
    )


def number_stored_rows(rows: DataFrame, name: str) -> DataFrame:
    """Add each row's zero-based index in the range-sorted Parquet table it is read from.

    Spark does not guarantee file read order, so this recovers the order of a mix stored without its
    positions. Files are ordered by writer task number, then by file number within the task. Rows
    that are not read from a single table are first materialized in their current order.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return number_stored_rows(materialize(rows).frame, name)
    indexed = rows.select(
        F.struct(rows["*"]), metadata["file_path"], metadata["row_index"]
    )
    indexed = indexed.toDF("row", "file", "index")
    file_counts = materialize(indexed.groupBy("file").count()).frame
    sort_keys = (
        F.regexp_extract("file", regex, 1).try_cast("bigint") for regex in _FILE_NUMBERS
    )
    file_offsets = running_totals(file_counts, [*sort_keys, "file"], end=F.col("count"))
    joined = indexed.join(_broadcast_if_small(file_offsets), "file")
    return _flatten_row(joined, name, F.expr("end - count + index"))


def _assign_schedule_ids(
    sources: DataFrame, schedules: Mapping | Sequence
) -> DataFrame:
    """Add a ``schedule`` column with each source's schedule index, or null if it has none."""
    if isinstance(schedules, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), i)
            for i, name in enumerate(schedules)
        )
        return sources.withColumn("schedule", F.coalesce(*cases))
    ranked = running_totals(
        sources, [F.asc_nulls_last("source")], schedule=F.lit(1)
    ).frame
    return ranked.withColumn("schedule", (F.col("schedule") - 1) % len(schedules))


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute words per unit of weight by water-filling until no more sources reach their cap."""
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * scale >= F.col("most"))
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("most")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return scale
        scale = (budget * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _join_sources(doc_offsets: DataFrame, sources: Snapshot) -> DataFrame:
    """Join documents to their source, using a broadcast join or a join salted by slice.

    A source's row numbers are consecutive, so slices can be derived without counting rows.
    """
    documents = doc_offsets.withColumn("key", F.struct("source"))
    lookup = sources.frame.withColumn("key", F.struct("source")).drop("source")
    if can_broadcast(sources):
        return documents.join(F.broadcast(lookup), "key")
    salted = documents.withColumn("slice", F.expr(f"row DIV {SLICE_ROWS}"))
    return salted.join(
        lookup.withColumn("slice", F.explode("slices")), ["key", "slice"]
    )


def _with_last_epoch(doc_offsets: DataFrame, targets: Snapshot) -> DataFrame:
    """Select the documents for each source's last, partial epoch.

    Adds ``laps`` (the source's number of full epochs), ``in_last_lap`` (whether the document is
    selected) and ``last_end`` (a selected document's end offset within that epoch).
    """
    source_cols = [*targets.frame.columns, "laps", "rest"]
    epochs = F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    cutoffs = materialize(
        _join_sources(doc_offsets, targets)
        .withColumns(
            {"laps": epochs, "rest": F.col("target") - epochs * F.col("source_size")}
        )
        .groupBy(*source_cols)
        .agg(F.expr("min(struct(end - source_start <= rest, row, words)) AS cut"))
    )
    groups = (
        _join_sources(doc_offsets, cutoffs)
        .withColumn("lot", _selection_group())
        .groupBy(*source_cols, "cut", "lot")
    )
    candidates = (
        groups.agg(
            F.expr("sum(if(lot IS NOT NULL OR row < cut.row, words, 0)) AS words")
        )
        .groupBy(*source_cols, "cut")
        .agg(
            F.expr("sum(nvl2(lot, 0, words)) AS settled"),
            F.expr(
                "sort_array(collect_list(nvl2(lot, struct(lot, words), NULL))) AS lots"
            ),
        )
    )
    # Enumerate all subset sums. Each sum's index is a bitmask of the groups it includes.
    sums = "aggregate(lots.words, array(settled), (s, lot) -> s || transform(s, n -> n + lot))"
    nearest = (
        "array_min(transform(sums, (n, choice) -> struct(abs(n - rest), choice, n)))"
    )
    best_fit = candidates.withColumn("sums", F.expr(sums)).withColumn(
        "best", F.expr(nearest)
    )
    chosen = "filter(lots.lot, (lot, i) -> getbit(best.choice, i) = 1) AS chosen"
    best_fit = materialize(
        best_fit.selectExpr(*source_cols, "cut", chosen, "best.n AS last_words")
    )

    epoch_offsets = running_totals(
        best_fit.frame, ["first_row"], last_laps_end=F.col("last_words")
    )
    is_selected = F.coalesce(
        F.array_contains("chosen", _selection_group()), F.expr("row < cut.row")
    )
    documents = _join_sources(doc_offsets, epoch_offsets).withColumn(
        "in_last_lap", is_selected
    )
    word_count = F.expr("if(in_last_lap, words, 0)")
    result = running_totals(
        documents.drop("slices", "chosen"), ["row"], last_end=word_count
    ).frame
    return result.withColumn(
        "last_end", F.expr("last_end - last_laps_end + last_words")
    )


def _selection_group() -> Column:
    """Return a document's selection group for the last epoch, or null if its selection is fixed.

    A group is included or excluded as a unit. Documents near ``cut``, the document containing the
    epoch's cutoff, each form their own group. Beyond those, one group on each side is just large
    enough to compensate for including or excluding the whole cutoff document.
    """
    min_center = f"first_row + {SINGLE_LOTS}"
    max_center = f"last_row - {SINGLE_LOTS}"
    offset = F.expr(f"row - least(greatest(cut.row, {min_center}), {max_center})")
    start = F.expr("end - words")
    cutoff = F.expr("source_start + rest")
    return (
        F.when(F.abs(offset) <= SINGLE_LOTS, offset)
        .when(
            (offset < 0) & (F.col("end") > cutoff - F.col("cut.words")),
            -SINGLE_LOTS - 1,
        )
        .when((offset > 0) & (start < cutoff + F.col("cut.words")), SINGLE_LOTS + 1)
    )


def _assign_copy_positions(
    documents: DataFrame, schedules: Sequence[Schedule], word_targets: Sequence[float]
) -> DataFrame:
    """Build the plan with each copy's position, given the total target words per schedule."""
    size = F.expr("words DIV rows")
    copies = F.expr("if(words > 0, laps + int(in_last_lap), 0)")

    def share_to_time(share: Column) -> Column:
        return _by_schedule(schedules, lambda schedule: schedule.time_due(share))

    def time_to_position(time: Column) -> Column:
        # Round to whole words so the result does not depend on floating-point summation order.
        due = (
            round(words) * s.share_due(time)
            for words, s in zip(word_targets, schedules)
            if words
        )
        return F.floor(sum(due, F.lit(0.5)))

    def get_midpoint_share(half_size: Column, epoch: Column) -> Column:
        end = F.when(epoch < F.col("laps"), F.expr("end - source_start")).otherwise(
            F.col("last_end")
        )
        return (epoch * F.col("source_size") + end - half_size) / F.col("target")

    shares = F.transform(
        F.array_repeat(F.col("words") / 2, copies.cast("int")), get_midpoint_share
    )
    return documents.select(
        "doc_id",
        "source",
        "digest",
        "rows",
        size.alias("size"),
        "source_size",
        "target",
        (size * copies).alias("taken"),
        F.transform(F.transform(shares, share_to_time), time_to_position).alias(
            "positions"
        ),
    )


def _by_schedule(
    schedules: Sequence[Schedule], value: Callable[[Schedule], Column]
) -> Column:
    """Evaluate ``value`` for each row's schedule, or return 0 if it is missing or has no weight."""
    cases = (
        F.when(F.col("schedule") == i, value(schedule))
        for i, schedule in enumerate(schedules)
        if schedule.mean
    )
    return F.coalesce(*cases, F.lit(0.0))


def _broadcast_if_small(table: Snapshot) -> DataFrame:
    return F.broadcast(table.frame) if can_broadcast(table) else table.frame


def _flatten_row(df: DataFrame, name: str | None, value: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, adding ``value`` as column ``name`` if given."""
    row = F.col("row") if name is None else F.col("row").withField(f"`{name}`", value)
    return df.select(row.alias("row")).select("row.*")


def _document_key(digest: Column) -> Column:
    """Build a null-safe composite join key for a document."""
    return F.struct("doc_id", "source", digest.alias("digest")).alias("key")


def _clamp(value: Column, most: float) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(most))
