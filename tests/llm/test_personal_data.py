"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from batchlens.llm import queries
from batchlens.llm.detectors import DETECTORS, PLAIN_DETECTORS, Detector
from batchlens.llm.masks import pseudonyms
from batchlens.llm.personal_data import find_personal_data, redact
from batchlens.sources.tables import table_path
from tests.helpers import frame, get_physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted = (digit * (1 + i % 2) for i, digit in enumerate(digits(value)[::-1]))
    return (
        13 <= len(digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def brute_force_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]


def spans(spark, texts, detectors=DETECTORS, **options):
    pii_df = find_personal_data(documents(spark, texts), detectors, **options)
    return [
        [tuple(s.values()) for s in row]
        for _, row in rows(pii_df.select("doc_id", "spans"))
    ]


def test_plain_detectors_match_brute_force_on_fuzzed_text(spark):
    parts = [*"aZ_.@@+- ()1é😀\n\ufeff", "4111 1111 1111 1111", "a@b.c", "1.2.", "256"]
    parts += ["007.", "+49", "555-0100", "0" * 25, "10.0.0.1"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4"]
    expected = [brute_force_matches(text) for text in texts]
    assert {span[0] for row in expected for span in row} == REFERENCE_DETECTORS.keys()
    assert [
        [span[:3] for span in row] for row in spans(spark, texts, PLAIN_DETECTORS)
    ] == expected


def test_additional_pii_types_use_validators_and_context(spark):
    cases = {
        "Pay GB82 WEST 1234 5698 7654 32 NOW": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "Pay GB83 WEST 1234 5698 7654 32 NOW": [],
        "BE68539007547034.": [("iban", "BE68539007547034")],
        "from 2001:db8::8a2e:370 at 12:30:45, a[1::2]": [
            ("ipv6", "2001:db8::8a2e:370")
        ],
        "It is 219-09-9999.": [("ssn", "219-09-9999")],
        "Part 219-09-9999": [],
        "SSN 666-09-9999": [],
        "Patient 943 476 5919": [("health_number", "943 476 5919")],
        "Patient 943 476 5918": [],
        "Some 943 476 5919": [],
        "Call (212) 555-0100": [("local_phone", "(212) 555-0100")],
        "Call +1 (212) 555-0100": [("phone", "+1 (212) 555-0100")],
        "Recall 212-555-0100": [],
        "Born on 29.02.1984": [("birth_date", "29.02.1984")],
        "Born on 29.02.1985": [],
        "Printed 1984-02-29": [],
    }
    for (text, expected), actual in zip(cases.items(), spans(spark, cases)):
        assert [
            (kind, text[start:end]) for kind, start, end, _ in actual
        ] == expected, text


def test_only_whole_words_in_context_window_affect_score(spark):
    expected = {
        "10.0.0.1": 0.75,
        "HOST=10.0.0.1": 1.0,
        "10.0.0.1 is the version": 0.5,
        "host 10.0.0.1 version": 0.75,
        "host" + "😀" * 36 + "10.0.0.1": 1.0,
        "host" + "😀" * 37 + "10.0.0.1": 0.75,
        "ghost" + "😀" * 36 + "10.0.0.1": 0.75,
        "10.0.0.1" + " " * 36 + "hostile": 0.75,
    }
    assert [span[3] for (span,) in spans(spark, expected)] == list(expected.values())


def test_supports_custom_detector_and_min_score(spark):
    detectors = [
        Detector("badge", "B-[0-9]{6}", score=0.375, supporting="employee staff")
    ]
    texts = ["Staff no. B-123456", "B-123456"]
    assert spans(spark, texts, detectors) == [[("badge", 10, 18, 0.625)], []]
    assert spans(spark, texts, detectors, min_score=0)[1] == [("badge", 0, 8, 0.375)]


def test_pathological_input_does_not_hang_or_overflow_stack(spark):
    texts = [
        part * 300_000 + " a@b.c" for part in ("x", "1", "1 ", "a.", "+1", "a:", "@a")
    ]
    *actual, long_email_spans, ip_spans = spans(
        spark, [*texts, "a@" + "b." * 300_000, "é 10.0.0.1;" * 60_000]
    )
    assert [[span[:3] for span in row] for row in actual] == [
        [("email", len(text) - 5, len(text))] for text in texts
    ]
    assert long_email_spans[0][:3] == ("email", 0, 600_001)
    assert [span[1] for span in ip_spans] == list(range(2, 660_000, 11))


def test_redact_masks_overlapping_spans_once_and_preserves_other_text(spark):
    expected = {
        "😀 a@b.c,\ufeffd@e.f\ufeff!": "😀 <EMAIL>,\ufeff<EMAIL>\ufeff!",
        "me@10.0.0.1.test 10.0.0.2": "<EMAIL> <IP>",
        "4111-1111-1111-1111": "<CARD>",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = with_clashing_columns(documents(spark, expected))
    redacted_df = redact(find_personal_data(docs.union(docs)))
    assert redacted_df.columns == [*docs.columns, "spans"]
    assert [text for _, text in rows(redacted_df.select("doc_id", "text"))[::2]] == [
        *expected.values()
    ]
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(redacted_df))


def test_pseudonyms_depend_on_normalised_value_and_secret(spark):
    texts = ["A-B@c.d, ab@c.d, 4111 1111 1111 1111", "é a-b@C.D, 4111-1111-1111-1111"]
    pii_df = find_personal_data(documents(spark, texts), PLAIN_DETECTORS)

    def get_pseudonyms(secret):
        redacted_df = redact(pii_df, pseudonyms(secret)).select("doc_id", "text")
        assert not re.search(
            "Python|Pandas|Arrow|Exchange", get_physical_plan(redacted_df)
        )
        joined = "|".join(text for _, text in rows(redacted_df))
        assert (
            re.sub("_[a-p]{12}>", ">", joined)
            == "<EMAIL>, <EMAIL>, <CARD>|é <EMAIL>, <CARD>"
        )
        return re.findall("[a-p]{12}", joined)

    tokens = get_pseudonyms("made-up secret")
    assert list(map(tokens.index, tokens)) == [0, 1, 2, 0, 2]
    assert not set(tokens) & set(get_pseudonyms("another made-up secret"))


def test_null_mask_deletes_only_its_span(spark):
    texts = ["to a@b.c: 4111111111111111."]
    pii_df = find_personal_data(documents(spark, texts), PLAIN_DETECTORS)
    redacted_df = redact(
        pii_df, lambda kind, value: F.when(kind == "card", F.right(value, F.lit(4)))
    )
    assert rows(redacted_df.select("text")) == [("to : 1111.",)]


@pytest.mark.parametrize("given", [[], [(None, None, "old")]])
def test_handles_empty_or_null_input(spark, given):
    docs = frame(spark, "doc_id bigint, text string, spans string", given)
    assert rows(redact(find_personal_data(docs))) == [(None, None, [])] * len(given)


def test_query_counts_and_digests_match_brute_force_on_sample_data(spark, sample_dir):
    texts = pq.read_table(
        table_path(sample_dir, "documents"), columns=["doc_id", "text"]
    )
    actual = rows(queries.personal_data(spark, sample_dir))
    for (doc_id, text), (*summary, all_spans) in zip(rows(texts), actual, strict=True):
        expected_spans = brute_force_matches(text)
        serialised = ",".join(":".join(map(str, span)) for span in expected_spans)
        counts = [
            sum(span[0] == kind for span in expected_spans)
            for kind in REFERENCE_DETECTORS
        ]
        assert summary == [
            doc_id,
            *counts,
            hashlib.sha256(serialised.encode()).hexdigest(),
        ]
        assert all_spans.startswith(serialised)
    assert all(any(row[column] for row in actual) for column in range(1, 5))
