"""Test operator correctness and partition balance when one key has a third of the rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, permutations
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.analytics.family import find_ancestors, find_families
from batchlens.analytics.web_visitors import related_pages
from batchlens.operators import joins, ordering, pairs
from batchlens.operators.graph.contraction import connected_components
from batchlens.operators.joins import lookup_join, packed_join, tiled_join
from batchlens.operators.lists import collect_sorted_lists
from batchlens.operators.ordering import join_top_entries, number_rows, running_totals
from batchlens.operators.pairs import PairCounts
from batchlens.operators.ranking import top_k
from batchlens.sources.scratch import materialize, allocate_scratch_folder
from tests.helpers import frame, rows


@pytest.fixture
def sixteen_tasks(spark):
    """Use 16 shuffle partitions and disable AQE coalescing so their sizes can be compared."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_skewed_df(spark, num_rows: int, value_col: str) -> DataFrame:
    """Build a DataFrame where a third of the rows have ``key`` 0 and the rest have unique keys."""
    return spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", f"id AS {value_col}"
    )


def get_partition_sizes(df: DataFrame) -> list[int]:
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()[
        "task"
    ]
    return list(Counter(partition_ids.to_pylist()).values())


@pytest.mark.usefixtures("sixteen_tasks")
def test_tiled_join_balances_partitions_when_both_sides_are_skewed(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 16)
    joined_df = tiled_join(
        make_skewed_df(spark, 900, "a"), make_skewed_df(spark, 600, "b"), ["key"]
    )
    sizes = get_partition_sizes(joined_df)
    assert sum(sizes) == joined_df.distinct().count() == 300 * 200 + 400
    assert max(sizes) < 0.15 * sum(sizes)


@pytest.mark.usefixtures("sixteen_tasks")
def test_packed_join_colocates_rows_by_owner_unless_skewed(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 16)
    monkeypatch.setattr(joins, "EXPANDING_ROWS", 20)
    left_df = make_skewed_df(spark, 900, "a").withColumn(
        "owner", F.expr("if(a < 300, 0, a DIV 10)")
    )
    right_df = make_skewed_df(spark, 600, "b").withColumn(
        "note", F.expr("if(b % 2 = 0, string(b), NULL)")
    )
    joined_df = packed_join(left_df, right_df, ["key"], together=["owner"])
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    owner_partitions_df = joined_df.select("owner", F.spark_partition_id()).distinct()
    partition_counts = dict(rows(owner_partitions_df.groupBy("owner").count()))
    assert partition_counts.pop(0) > 4 and set(partition_counts.values()) == {1}


@pytest.mark.usefixtures("sixteen_tasks")
def test_lookup_join_salts_hot_key_when_table_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "LOOKUP_SLICE_ROWS", 50)
    lookup_table = materialize(spark.range(9000).toDF("key"))
    sizes = get_partition_sizes(
        lookup_join(make_skewed_df(spark, 9000, "a"), lookup_table, ["key"])
    )
    assert sum(sizes) == 9000 and max(sizes) < 0.15 * 9000


@pytest.mark.usefixtures("sixteen_tasks")
def test_number_rows_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "EXPANSION_ROWS", 50)
    keys_df = make_skewed_df(spark, 9000, "a").select("key")
    numbered_df = number_rows(keys_df, ["key"])
    assert rows(numbered_df) == [
        (n, *row) for n, row in enumerate(rows(keys_df), start=1)
    ]
    assert max(get_partition_sizes(numbered_df)) < 0.15 * 9000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("everything_is_large")
def test_salted_lookup_matches_plain_join(spark, how):
    keys = [None, *"abcdefgh"]
    facts_df = frame(
        spark, "key string, n int", [(key, n // 2) for key in keys for n in range(7)]
    )
    lookup_df = frame(
        spark, "key string, m int", [(key, 1) for key in keys[:6]] + [("a", 2)]
    )
    joined_df = lookup_join(facts_df, materialize(lookup_df), ["key"], how)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("ranges", [1, 9])
def test_running_totals_are_independent_of_partition_count(spark, ranges):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", ranges
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    amounts = [(n, n % 7 - 3) for n in range(500)]
    amounts_df = frame(session, "n int, amount int", amounts)
    totals = running_totals(amounts_df, [F.desc("n")], total=F.col("amount"))
    expected = list(accumulate(amount for _, amount in reversed(amounts)))
    assert [total for *_, total in reversed(rows(totals.frame))] == expected
    assert totals.metrics == {"total": expected[-1]}


def test_join_top_entries_applies_per_request_limit(spark):
    entries_df = frame(
        spark, "list int, entry string", [(1, "c"), (1, "a"), (1, "b"), (2, "z")]
    )
    requests_df = frame(spark, "list int, depth int", [(1, 2), (2, 5), (3, 1)])
    top_entries_df = join_top_entries(
        requests_df, entries_df, ["list"], ["entry"], "depth"
    )
    assert rows(top_entries_df) == [(1, 2, "a"), (1, 2, "b"), (2, 5, "z")]


@pytest.mark.usefixtures("everything_is_large")
def test_list_segments_concatenate_in_sorted_order(spark):
    entries = [f"{n * 37 % 100}" for n in range(150)]
    df = frame(
        spark, "key int, text string", [(1, entry) for entry in entries] + [(2, "x")]
    )
    *segments, short_list_row = rows(
        collect_sorted_lists(df, "key", F.col("text"), ",", segments=True)
    )
    assert len(segments) > 1 and short_list_row == (2, 0, "x")
    assert ",".join(text for _, _, text in segments) == ",".join(sorted(entries))


@pytest.mark.usefixtures("everything_is_large")
def test_duplicate_entries_are_split_across_segments(spark):
    df = frame(spark, "key int, text string", [(1, "a")] * 9)
    segments = rows(collect_sorted_lists(df, "key", F.col("text"), "", segments=True))
    assert [text for _, _, text in segments] == ["aa", "aa", "aa", "aaa"]


@pytest.mark.parametrize(
    "hub_sizes", [[40, 30, 25, 12], [11] * 90], ids=["few hubs", "many hubs"]
)
def test_pair_counts_are_exact_with_overlapping_hubs(spark, monkeypatch, hub_sizes):
    monkeypatch.setattr(pairs, "HUB_MEMBERS", 10)
    monkeypatch.setattr(pairs, "FOLDED_MEMBERS", 4)
    rng = random.Random(1)
    groups = [rng.sample(range(60), size) for size in hub_sizes + [3] * 30 + [6]]
    groups += [groups[0], groups[-1], groups[-1]]
    expected = Counter(pair for members in groups for pair in permutations(members, 2))
    memberships = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    table = materialize(frame(spark, "group int, member int", memberships))
    counts = PairCounts.of(table)

    query_pairs = list(permutations(range(61), 2))
    result_df = counts.add_to(frame(spark, "member int, other int", query_pairs))
    assert rows(result_df) == [(*pair, expected[pair]) for pair in query_pairs]

    requests_df = table.frame.selectExpr(
        "member", "1 + member % 4 AS depth", "member % 5 AS cost"
    )
    actual = {
        (a, b): shared
        for a, b, shared in rows(counts.best_partners(requests_df.distinct()))
    }
    assert actual.items() < expected.items()
    for member in range(60):
        member_pairs = [pair for pair in expected if pair[0] == member]
        member_pairs.sort(key=lambda pair: (-expected[pair], pair[1] % 5, pair))
        assert set(member_pairs[: 1 + member % 4]) <= actual.keys()


def test_many_overlapping_hubs_do_not_materialize_pairs(spark):
    df = spark.range(200 * 5000).selectExpr(
        "id DIV 5000 AS group", "id % 5000 AS place"
    )
    counts = PairCounts.of(
        materialize(df.selectExpr("group", "group * 100 + place AS member"))
    )
    assert counts.listed.rows == 0
    requests_df = spark.range(24_900).selectExpr(
        "id AS member", "1 AS depth", "0 AS cost"
    )
    top_df = top_k(
        counts.best_partners(requests_df), ["member"], [F.desc("shared"), "other"], 1
    )
    assert rows(top_df.where("member IN (0, 12345)")) == [
        (0, 1, 1, 1),
        (12_345, 12_300, 50, 1),
    ]


@pytest.mark.usefixtures("everything_is_large")
def test_connected_components_cleans_up_intermediate_tables(spark):
    scratch_dir = Path(
        allocate_scratch_folder(spark, "probe").uri.removeprefix("file:")
    ).parent
    existing_paths = set(scratch_dir.iterdir())
    labels = connected_components(
        spark.range(60).selectExpr("id AS src", "id + 2 AS dst")
    )
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1
    assert rows(labels.frame.groupBy("label").count().select("count")) == [(31,), (31,)]


def test_related_pages_avoids_pair_explosion_from_crawler(spark):
    crawler_df = spark.range(50_000).selectExpr(
        "'crawler' AS remote_addr", "id AS page"
    )
    human_df = frame(
        spark, "remote_addr string, page bigint", [("person", 777), ("person", 40_000)]
    )
    related_df = related_pages(crawler_df.unionByName(human_df), k=2).where(
        "page IN (0, 777)"
    )
    assert rows(related_df) == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (777, 1, 40_000, 2),
        (777, 2, 0, 1),
    ]


def test_ancestors_and_families_handle_deep_hierarchies(spark):
    def make_chain_df(length: int) -> DataFrame:
        return spark.range(length).selectExpr("id AS child", "id + 1 AS parent")

    expected = [(a, b, b - a) for a in range(150) for b in range(a + 1, 151)]
    assert rows(find_ancestors(make_chain_df(150))) == expected
    assert rows(find_families(make_chain_df(3000)).drop("person").distinct()) == [
        (0, 3001)
    ]
