"""Tests for source mixing: per-source targets, document sampling and curriculum ordering."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from batchlens.llm import mixing
from batchlens.llm.mixing import Schedule, mix_sources, number_stored_rows
from tests.helpers import frame, get_physical_plan, rows, collect_ordered_rows
from tests.llm.corpus import with_clashing_columns

SCHEMA = "doc_id bigint, source string, text string"


def level(weight):
    return Schedule((weight, weight))


def corpus(spark, **doc_counts):
    """Create the given number of documents per source, averaging ten words each."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return frame(
        spark, SCHEMA, [(i, s, "w " * (5 + i % 2 * 10)) for i, s in enumerate(sources)]
    )


@pytest.mark.parametrize("weights", [(1, 1), (0, 4), (3, 0), (2, 0, 0, 5, 1)])
def test_cumulative_share_matches_weight_integral_and_is_invertible(spark, weights):
    schedule = Schedule(weights)
    shares = np.linspace(0.01, 0.99, 25)
    shares_df = frame(spark, "share double", [(share,) for share in shares.tolist()])
    times_df = shares_df.withColumn("time", schedule.time_due(F.col("share")))
    _, times, round_trip = zip(
        *rows(times_df.withColumn("back", schedule.share_due(F.col("time"))))
    )
    grid = np.linspace(0, 1, 100_001)
    integral = np.interp(grid, np.linspace(0, 1, len(weights)), weights).cumsum()
    assert np.interp(times, grid, integral / integral[-1]) == pytest.approx(
        shares, abs=1e-4
    )
    assert round_trip == pytest.approx(shares)


@pytest.mark.parametrize("large", [False, True])
def test_redistributes_unused_budget_from_small_sources(
    spark, request, monkeypatch, large
):
    if large:
        request.getfixturevalue("everything_is_large")
        monkeypatch.setattr(mixing, "SLICE_ROWS", 7)
    docs = corpus(spark, a=10, b=60, c=300, d=630)
    plan = mix_sources(docs, [level(3), level(1), level(2)], 1.5, 2).plan.toPandas()
    by_source = plan.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum")
    )
    assert list(by_source["target"]) == pytest.approx([200, 1200, 5440, 8160])
    assert (by_source["taken"] - by_source["target"]).abs().max() <= 7.5
    assert (plan["taken"] == plan["size"] * plan["positions"].map(len)).all()
    assert (plan["taken"] <= 2 * plan["size"]).all()


def test_order_follows_curriculum_regardless_of_partitioning(spark):
    docs = corpus(spark, early=500, late=500, unwanted=20)
    schedules = {"early": Schedule((1, 0)), "late": Schedule((0, 1))}

    def mix_and_collect(df):
        return collect_ordered_rows(mix_sources(df, schedules, 1.4).arrange(df, "at"))

    ordered_rows = mix_and_collect(docs)
    assert mix_and_collect(docs.repartition(5)) == ordered_rows
    _, sources, texts, positions = map(np.array, zip(*ordered_rows))
    assert set(sources) == {"early", "late"}
    sizes = np.char.count(texts, "w")
    assert np.abs(sizes.cumsum() - sizes / 2 - positions).max() <= 15
    late_share_by_quarter = [
        part.mean() for part in np.array_split(sources == "late", 4)
    ]
    assert late_share_by_quarter == pytest.approx(
        [0.125, 0.375, 0.625, 0.875], abs=0.03
    )


def test_sampling_minimises_deviation_from_source_targets(spark):
    rng = np.random.default_rng(0)
    sizes = {
        f"s{i:02d}": rng.lognormal(4, 1.5, 1 + i % 11).astype(int) + 1
        for i in range(44)
    }
    sizes |= {f"huge{i}": np.array([3000] + [10] * 400) for i in range(8)}
    texts = [
        (source, "w " * size)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    docs = frame(spark, SCHEMA, [(i, *row) for i, row in enumerate(texts)])
    plan = mix_sources(docs, [level(1)], budget=1.37, max_epochs=50).plan
    for source, target, sampled_size in rows(
        plan.groupBy("source", "target").sum("taken")
    ):
        epochs = target // sizes[source].sum()
        min_error = abs(round(target, -1) - target)
        if len(sizes[source]) <= 11:
            choices = np.array(
                list(product((epochs, epochs + 1), repeat=len(sizes[source])))
            )
            min_error = np.abs(choices @ sizes[source] - target).min()
        assert abs(sampled_size - target) == pytest.approx(min_error)


def test_row_numbers_follow_numeric_task_and_file_order(spark, tmp_path):
    names = ["00002-b-c000", "10001-a-c999", "10001-a-c1000", "100000-a-c000"]
    for i, name in enumerate(names):
        pq.write_table(
            pa.table({"n": [2 * i, 2 * i + 1]}), tmp_path / f"part-{name}.parquet"
        )
    for df in (spark.read.parquet(str(tmp_path)), spark.range(8, numPartitions=3)):
        assert rows(number_stored_rows(df, "place")) == [(n, n) for n in range(8)]


def test_handles_edge_case_rows(spark):
    data = [
        (1, None, "a b"),
        (None, None, "a\x0bb\u00a0c"),
        (2, "", None),
        (3, "é", "w " * 200_000),
        (4, "z", "a b c"),
        (4, "z", "a b c"),
        (5, "z", " "),
    ]
    docs = with_clashing_columns(frame(spark, SCHEMA, data))
    mix = mix_sources(docs, [level(1)], budget=5, max_epochs=2)
    sizes = [(None, 2), (1, 2), (2, 0), (3, 200_000), (4, 3), (5, 0)]
    assert rows(mix.plan.select("doc_id", "size", "taken")) == [
        (i, n, 2 * n) for i, n in sizes
    ]
    assert rows(mix.plan.where("doc_id = 4").select("rows", "source_size")) == [(2, 6)]
    mixed_df = mix.arrange(docs)
    assert mixed_df.columns == docs.columns
    assert [i for (i,) in rows(mixed_df.select("doc_id"))] == [
        None,
        None,
        1,
        1,
        3,
        3,
        4,
        4,
        4,
        4,
    ]
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(mixed_df))


@pytest.mark.parametrize("given", [[], [(1, "a", None)]])
def test_handles_empty_or_null_input(spark, given):
    docs = frame(spark, SCHEMA, given)
    mix = mix_sources(docs, [level(1)])
    assert rows(mix.plan.select("target", "taken")) == [(0.0, 0)] * len(given)
    assert rows(mix.arrange(docs)) == []
