"""Test URL rules and the URL template tree. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from batchlens.llm.queries import URL_RULES
from batchlens.llm.url_filters import UrlRule, filter_urls
from tests.helpers import frame, rows
from tests.llm.corpus import with_clashing_columns

SCHEMA = "page_id bigint, url string, is_bad boolean"


def pages(spark, labelled_urls):
    return frame(
        spark,
        SCHEMA,
        [(i, url, is_bad) for i, (url, is_bad) in enumerate(labelled_urls)],
    )


def test_longest_matching_rule_takes_precedence(spark):
    deep = "/a" * 5000
    expected = {
        "https://WWW.Example.ORG/en/17?x=/es/": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
        ),
        "http://example.org/en/27#top": ("example.org", "/en/27", "org/"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None),
        "x://com/de/": ("com", "/de/", "com/de/"),
        "http://É.COM/DE/1\n": ("É.com", "/DE/1\n", None),
        "http://a.com:80/de/1": ("a.com:80", "/de/1", None),
        f"http://a.net{deep}": ("a.net", deep, None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    df = with_clashing_columns(pages(spark, [(url, None) for url in expected]))
    verdicts_df = filter_urls(df.union(df), URL_RULES).drop("template", "purity")
    block_rules = ("example.org/en/1", "com/de/")
    assert rows(verdicts_df)[::2] == [
        (i, *parts, "block" if parts[2] in block_rules else "allow")
        for i, parts in enumerate(expected.values())
    ]


@pytest.mark.parametrize("large", [False, True])
def test_templates_propagate_labels_to_unlabelled_urls(spark, request, large):
    if large:
        request.getfixturevalue("everything_is_large")
    labelled_urls = [(f"http://a.test/news/{i}", i == 0) for i in range(40)]
    labelled_urls += [(f"http://a.test/tag/{chr(97 + i) * 3}", True) for i in range(20)]
    labelled_urls += [(f"http://a.test/forum/{i}", i % 2 == 0) for i in range(20)]
    # Two labels are too few to block a branch, but pooling eight similar branches gives enough.
    labelled_urls += [
        (f"http://b.test/{shop}/{i}", True if i < 2 else None)
        for shop in "ghijklmn"
        for i in range(6)
    ]
    labelled_urls += [(f"http://b.test/help/{i}", False) for i in range(30)]
    labelled_urls += [("http://c.test/tag/one", True)]
    expected = {
        "http://a.test/news/999": ("allow", "a.test/news/*"),
        "http://a.test//tag/unseen/": ("block", "a.test/tag/*"),
        "http://a.test/tag/pinned": ("allow", "a.test/tag/*"),
        "http://a.test/forum/3f2a9c0e-77b1-4d2c-9e55-0123456789ab": (
            "allow",
            "a.test/forum/*",
        ),
        "http://b.test/k/77": ("block", "b.test/{g..n}/*"),
        "http://c.test/tag/two": ("allow", "c.test/*/*"),
        "http://d.test": ("allow", "d.test"),
    }
    df = pages(spark, [(url, None) for url in expected] + labelled_urls)
    verdicts_df = filter_urls(
        df, [UrlRule("allow", "a.test", "/tag/pin")], F.col("is_bad")
    )
    actual = rows(verdicts_df.select("page_id", "verdict", "template"))
    assert len(actual) == len(expected) + len(labelled_urls)
    assert [row[1:] for row in actual[: len(expected)]] == list(expected.values())


def test_block_rule_does_not_propagate_to_unlabelled_siblings(spark):
    urls = [f"http://shop.com/de/{i}" for i in range(20)]
    urls += [*(f"http://shop.com/en/{i}" for i in range(1000)), "http://shop.com/"]
    verdicts_df = filter_urls(pages(spark, [(url, None) for url in urls]), URL_RULES)
    assert rows(verdicts_df.groupBy("rule", "verdict").count()) == [
        (None, "allow", 1001),
        ("com/de/", "block", 20),
    ]


def group_paths(paths, key):
    groups = defaultdict(list)
    for path in paths:
        groups[key(path)].append(path)
    return groups


def build_reference_tree(paths, template, parent=(0.0, 0)):
    """Recursively yield ``(id, template, purity)`` for each ``(id, segments, label)`` path."""

    def get_labels(subset):
        return [label for _, _, label in subset if label is not None]

    def bad_rate(subset):
        return sum(get_labels(subset)) / len(get_labels(subset))

    def make_child(subset, prior, parent_count):
        n = len(get_labels(subset))
        return (
            prior
            if n == parent_count
            else (sum(get_labels(subset)) + min(n, 4) * prior) / (n + 4)
        ), n

    node = make_child(paths, *parent)
    branches = group_paths(paths, lambda path: "".join(path[1][:1]))
    terminal_paths = branches.pop("", [])
    yield from (
        (i, template, pytest.approx(make_child(terminal_paths, *node)[0]))
        for i, _, _ in terminal_paths
    )
    names = {
        segment: segment if len(subtree) >= 5 else "*"
        for segment, subtree in branches.items()
    }
    labelled_segments = [
        name for name in names.values() if name != "*" and get_labels(branches[name])
    ]
    for bucket in group_paths(
        labelled_segments, lambda s: math.floor(4 * bad_rate(branches[s]) + 0.5)
    ).values():
        pooled_rate = bad_rate(
            [path for segment in bucket for path in branches[segment]]
        )
        for segment in bucket if len(bucket) > 1 else []:
            std_error = math.sqrt(
                pooled_rate * (1 - pooled_rate) / len(get_labels(branches[segment]))
            )
            if abs(bad_rate(branches[segment]) - pooled_rate) <= 2 * std_error:
                names[segment] = f"{{{min(bucket)}..{max(bucket)}}}"
    for name, subtree in group_paths(
        (p for p in paths if p[1]), lambda p: names[p[1][0]]
    ).items():
        yield from build_reference_tree(
            [(i, s[1:], is_bad) for i, s, is_bad in subtree], f"{template}/{name}", node
        )


def test_templates_and_purities_match_reference_tree(spark):
    rng = random.Random(0)
    bad_rates = {"g": 0.0, "h": 0.1, "k": 0.5, "m": 0.9, "n": 1.0, "z": None}
    paths = []
    for i in range(900):
        segments = rng.choices(list(bad_rates), k=rng.randrange(4))
        probability = (
            bad_rates[segments[0]] if segments and rng.random() < 0.6 else None
        )
        paths.append(
            (i, segments, None if probability is None else rng.random() < probability)
        )
    df = pages(
        spark, [(f"http://h{i % 2}/{'/'.join(s)}", is_bad) for i, s, is_bad in paths]
    )
    verdicts_df = filter_urls(df, label=F.col("is_bad"))
    expected = [
        row
        for host in (0, 1)
        for row in build_reference_tree(paths[host::2], f"h{host}")
    ]
    assert rows(verdicts_df.select("page_id", "template", "purity")) == sorted(expected)
    assert verdicts_df.where("verdict = 'block'").count() > 100


def test_empty_input_returns_no_rows(spark):
    assert rows(filter_urls(pages(spark, []))) == []
