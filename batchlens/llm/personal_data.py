"""Detect and redact personal data (PII) using only DataFrame functions.

A regex finds candidate spans, a validator confirms them, and nearby context words adjust their
scores. Each row is processed independently, so no shuffle is needed, and the cost per span is only
slightly higher for a text with a million spans than for a text with one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.detectors import DETECTORS, Detector
from batchlens.llm.masks import Mask, by_kind

# Minimum score for a span to be reported.
MIN_SCORE = 0.5

# Context window size on each side of a span, and the score adjustment for a keyword within it.
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.25

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_personal_data(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` array of ``(kind, start, end, score)`` for the personal data in ``text``.

    Offsets are zero-based code point indices, and the end is exclusive. Spans are ordered by
    detector, then by position. Spans of one kind are leftmost, non-overlapping matches, and a match
    that fails validation is dropped entirely. Spans of different kinds may overlap.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows are
    processed independently, and empty input gives empty output. An existing ``spans`` column is
    overwritten; all others are preserved.
    """
    if not detectors:
        raise ValueError("there must be at least one detector")

    def find_spans(text: Column) -> Column:
        candidates = F.concat(
            *(_detect_spans(detector, text) for detector in detectors)
        )
        return F.filter(candidates, lambda span: span["score"] >= min_score)

    return docs.withColumn(
        "spans", _let(F.make_valid_utf8(F.coalesce("text", F.lit(""))), find_spans)
    )


def redact(annotated_docs: DataFrame, mask: Mask = by_kind) -> DataFrame:
    """Replace each span of ``text`` with its ``mask``, given :func:`find_personal_data` output.

    Overlapping spans are merged and use the first span's mask. A null mask deletes its span.
    Null text stays null.
    """

    def apply_masks(sorted_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            replacement = mask(
                span["kind"], _substring_utf32(utf32, span["start"], span["end"])
            )
            segment = F.concat_ws(
                "", _substring_utf32(utf32, prev_end, span["start"]), replacement
            )
            return F.when(span["start"] >= prev_end, segment)

        suffix = _substring_utf32(
            utf32, F.element_at(max_ends, -1), (F.length(utf32) / 4).cast("int")
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        bindings = F.struct(
            _prefix_scan(sorted_spans["end"], F.greatest).alias("reached"),
            _encode_utf32(F.make_valid_utf8("text")).alias("wide"),
        )
        return _let(
            bindings, lambda env: apply_masks(sorted_spans, env["reached"], env["wide"])
        )

    def to_sort_key(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    text = _let(F.sort_array(F.transform("spans", to_sort_key)), redact_sorted_spans)
    return annotated_docs.withColumn(
        "text", F.when(F.size("spans") > 0, text).otherwise(F.col("text"))
    )


def _detect_spans(detector: Detector, text: Column) -> Column:
    """Return one detector's spans. Offsets are computed only for texts with a validated match."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        bindings = F.struct(
            _prefix_scan(strides, lambda a, b: a + b).alias("ends"),
            _encode_utf32(text).alias("wide"),
        )

        def build_span(env: Column, match: Column, i: Column) -> Column:
            end = env["ends"][i]
            start = end - F.length(match)
            score = _score_span(detector, env["wide"], start, end)
            span = F.struct(F.lit(detector.kind), start, end, score)
            return F.when(detector.confirms(match), span)

        spans = _let(
            bindings,
            lambda env: F.transform(matches, lambda m, i: build_span(env, m, i)),
        )
        return F.when(
            F.exists(matches, detector.confirms),
            F.array_compact(spans).cast(_SPANS_SCHEMA),
        )

    candidates = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
    detected_spans = F.when(
        text.contains(detector.needs), _let(candidates, locate_matches)
    )
    return F.coalesce(detected_spans, F.array().cast(_SPANS_SCHEMA))


def _score_span(
    detector: Detector, utf32: Column, start: Column, end: Column
) -> Column:
    """Adjust the detector's base score using the keywords in the span's context window.

    One extra character is read on each side so that a word truncated by the window does not match.
    """
    window = CONTEXT_CHARACTERS + 1
    separator = F.lit(" ")
    before = F.lpad(
        _substring_utf32(utf32, F.greatest(start - window, F.lit(0)), start),
        window,
        " ",
    )
    context = F.concat(
        before,
        separator,
        F.rpad(_substring_utf32(utf32, end, end + window), window, " "),
    )
    score = F.lit(float(detector.score))
    for keywords, sign in ((detector.supporting, 1), (detector.contrary, -1)):
        if keywords:
            keyword_pattern = "|".join(map(re.escape, keywords.split()))
            has_keyword = context.rlike(rf"(?iu)\P{{L}}(?:{keyword_pattern})\P{{L}}")
            score += sign * CONTEXT_WEIGHT * has_keyword.cast("int")
    return F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate the expression wherever a lambda references it.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers, doubling the stride each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda total, i: combine(
                total, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(items: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(passes, items, scan_step)

    return _let(values.cast("array<int>"), scan)


def _encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32, whose fixed four-byte width allows constant-time indexing."""
    return F.encode(text, "UTF-32")


def _substring_utf32(utf32: Column, start: Column, end: Column) -> Column:
    """Decode the characters in ``[start, end)``. A BOM is prepended because decoding strips one."""
    byte_slice = F.substring(utf32, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")
