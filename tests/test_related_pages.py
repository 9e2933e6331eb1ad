"""Test that related pages are paired by numeric ID and returned by name, with ties broken by name."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations

import pytest

from batchlens.analytics.web_visitors import related_pages
from batchlens.operators.pairs import PairCounts
from tests.helpers import frame, rows, shrink_size_limits

VIEWS_SCHEMA = "remote_addr string, page string"

# IP addresses and paths are synthetic.
PAGES = ["", "/", "/10", "/9", "/B", "/a", "/é", "/～", "/\U0001f600"]
VISITOR_VIEWS = [
    (f"10.0.0.{n}", PAGES[(n * n + step) % 9]) for n in range(12) for step in (0, 1, 3)
]
CRAWLER_VIEWS = [("10.0.1.1", page) for page in [*PAGES, None]]
EDGE_CASE_VIEWS = [
    *VISITOR_VIEWS[:5],
    (None, "/a"),
    (None, "/lost"),
    ("10.0.0.1", None),
    ("10.0.2.2", "/alone"),
]


@pytest.mark.parametrize("is_large", [False, True], ids=["small", "large"])
def test_handles_ties_nulls_and_duplicates(spark, monkeypatch, is_large):
    if is_large:
        shrink_size_limits(monkeypatch)
    views = VISITOR_VIEWS + CRAWLER_VIEWS + EDGE_CASE_VIEWS
    pages_by_address = defaultdict(set)
    for address, page in views:
        if address is not None and page is not None:
            pages_by_address[address].add(page)
    pair_counts = Counter(
        pair for pages in pages_by_address.values() for pair in permutations(pages, 2)
    )
    expected = []
    for page in sorted(PAGES):
        top_related = sorted(
            (-n, other) for (source, other), n in pair_counts.items() if source == page
        )[:5]
        expected += [
            (page, rank, other, -n) for rank, (n, other) in enumerate(top_related, 1)
        ]
    assert rows(related_pages(frame(spark, VIEWS_SCHEMA, views))) == expected


def test_empty_input_returns_no_rows(spark):
    assert rows(related_pages(frame(spark, VIEWS_SCHEMA, []))) == []


def test_pair_counting_uses_numeric_page_ids(spark, monkeypatch):
    member_types, count_pairs = [], PairCounts.of

    def count_pairs_spy(memberships):
        member_types.append(dict(memberships.frame.dtypes)["member"])
        return count_pairs(memberships)

    monkeypatch.setattr(PairCounts, "of", count_pairs_spy)
    related_pages(frame(spark, VIEWS_SCHEMA, VISITOR_VIEWS))
    assert member_types == ["bigint"]
