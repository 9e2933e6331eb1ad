"""Tests for cycle detection and generation depth against brute force. All names are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from batchlens.analytics.family import generations, flag_cyclic_links
from batchlens.jobs.family import family_generations
from batchlens.operators.graph.paths import longest_paths
from batchlens.operators.quality import RejectedRowsError
from batchlens.sources.scratch import materialize
from tests.helpers import frame, rows, capture_write_plans, write_files

LINKS_SCHEMA = "child int, parent int"


def test_generations_of_random_cyclic_graph_match_brute_force(spark):
    num_people = 150
    adjacency = (
        np.random.default_rng(2).random((num_people, num_people)) < 1.4 / num_people
    )
    reachable = np.linalg.matrix_power(
        adjacency | np.eye(num_people, dtype=bool), num_people
    )
    cyclic, depth = adjacency & reachable.T, np.zeros(num_people, int)
    acyclic = adjacency & ~cyclic
    for _ in range(num_people):
        depth = (acyclic * (depth + 1)).max(axis=1)
    linked_ids = np.flatnonzero((adjacency | adjacency.T).any(axis=1))
    expected = [(i, depth[i], acyclic[i].sum(), cyclic[i].any()) for i in linked_ids]
    assert cyclic.sum() > 10 and depth.max() > 3
    links = frame(spark, LINKS_SCHEMA, 2 * np.argwhere(adjacency).tolist())
    assert rows(generations(flag_cyclic_links(links))) == expected


def test_long_chain_and_long_cycle_converge_in_few_iterations(spark, monkeypatch):
    chain = [(n, parent) for n in range(1, 1001) for parent in (n - 1, 5000 + n)]
    cycle = [(-1 - n, -1 - (n + 1) % 300) for n in range(300)]
    write_plans = []
    capture_write_plans(monkeypatch, write_plans.append)
    actual = generations(flag_cyclic_links(frame(spark, LINKS_SCHEMA, chain + cycle)))
    expected = [(n, 0, 0, True) for n in range(-300, 0)] + [(0, 0, 0, False)]
    expected += [(n, n, 2, False) for n in range(1, 1001)]
    assert rows(actual.where("person < 5000")) == expected
    assert len(write_plans) < 150


def test_longest_paths_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        longest_paths(materialize(frame(spark, "src int, dst int", [(1, 2), (2, 1)])))


def test_job_writes_valid_links_and_quarantines_invalid_links(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", links=["ann bo", "ann bo", "bo cy", "cy bo", "alone"]
    )
    output_dir = tmp_path / "out"
    with pytest.raises(RejectedRowsError):
        family_generations(spark, input_dir, str(output_dir), strict=True)
    assert not output_dir.exists()
    assert family_generations(spark, input_dir, str(output_dir)) == {
        "CIRCULAR": 2,
        "NO_PARENT": 1,
    }
    assert {
        table.name: rows(spark.read.parquet(str(table)))
        for table in output_dir.iterdir()
    } == {
        "links": [("ann", "bo")],
        "quarantine": [
            ("alone", None, "NO_PARENT"),
            ("bo", "cy", "CIRCULAR"),
            ("cy", "bo", "CIRCULAR"),
        ],
        "generations": [("ann", 1, 1, False), ("bo", 0, 0, True), ("cy", 0, 0, True)],
    }
