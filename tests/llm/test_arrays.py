"""Tests for the vectorised helpers on sliced arrays and arbitrary text."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from batchlens.llm.arrays import code_points, string_array, make_text_udf
from batchlens.llm.words import WORD_PATTERN, Words
from tests.helpers import rows
from tests.llm.corpus import documents

TEXTS = st.lists(st.text() | st.text("ab \t\x0b\x1c é"), min_size=1)


@given(TEXTS)
@settings(deadline=None)
def test_sliced_string_array_round_trips_through_code_points(texts):
    assert string_array(*code_points(pa.array(texts)[1:])).to_pylist() == texts[1:]


@given(TEXTS)
@settings(deadline=None)
def test_words_match_regex_and_have_no_hash_collisions(texts):
    words = Words.of(pa.array(texts)[1:])
    expected = [re.findall(WORD_PATTERN, text) for text in texts[1:]]
    assert list(words.lengths) == list(map(len, expected))
    assert words.distinct.take(words.index).to_pylist() == sum(expected, [])
    assert len(set(words.hashes)) == len(words.distinct)


def test_text_udf_limits_chunk_size_and_isolates_oversized_text(spark):
    rows_in_chunk = make_text_udf(
        lambda texts: pa.array([len(texts)] * len(texts)), "bigint", 10
    )
    docs = documents(spark, ["aaaa", None, "bbbbbb", "c" * 50, "d", "e"]).coalesce(1)
    assert [n for _, n in rows(docs.select("doc_id", rows_in_chunk("text")))] == [
        3,
        3,
        3,
        1,
        2,
        2,
    ]


def test_text_udf_replaces_invalid_utf8_bytes(spark):
    # Synthetic input that is deliberately invalid UTF-8.
    invalid_df = spark.range(1).selectExpr("string(X'41FF') AS text")
    assert rows(invalid_df.select(make_text_udf(pc.utf8_lower, "string")("text"))) == [
        ("a\ufffd",)
    ]
