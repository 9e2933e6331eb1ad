"""Test text readers, text writers and scratch storage."""

from __future__ import annotations

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from batchlens.sources import scratch, text
from batchlens.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    snapshot_stored_table,
    release_scratch,
)
from batchlens.sources.sinks import REPLACE, write_delimited
from tests.helpers import frame, read_text, rows, write_files


def test_scan_lines_includes_file_name_and_handles_crlf_and_gzip(spark, tmp_path):
    (tmp_path / "100% a+b.txt").write_bytes(b"one\r\n\r\ntwo")
    (tmp_path / "c.gz").write_bytes(gzip.compress(b"three\n"))
    assert rows(text.scan_lines(spark, str(tmp_path)).drop("arrived_at")) == [
        ("100% a+b.txt", ""),
        ("100% a+b.txt", "one"),
        ("100% a+b.txt", "two"),
        ("c.gz", "three"),
    ]


def test_scan_key_value_splits_on_first_separator(spark, tmp_path):
    input_dir = write_files(tmp_path, pairs=["a.b.c", "alone", ".x", ""])
    actual = rows(text.scan_key_value(spark, input_dir, "."))
    assert actual == [("", ""), ("", "x"), ("a", "b.c"), ("alone", "")]


def test_scan_delimited_treats_quotes_as_literal_and_invalid_fields_as_null(
    spark, tmp_path
):
    input_dir = write_files(tmp_path, records=['"a$$1$$extra', "b$$1.5", "c", ""])
    actual = rows(text.scan_delimited(spark, input_dir, "$$", "name string, n int"))
    assert actual == [("", None), ('"a', 1), ("b", None), ("c", None)]


def test_feed_is_derived_from_file_name_not_directory(spark, tmp_path):
    input_dir = write_files(tmp_path / "pos", pos1=["a"], net1=["b"])
    lines_df = text.scan_by_filename(spark, input_dir, ["pos", "net"])
    assert rows(lines_df.select("feed", "line")) == [("net", "b"), ("pos", "a")]
    with pytest.raises(text.UnknownFileError, match="net1"):
        text.scan_by_filename(spark, input_dir, ["pos"])


def test_write_delimited_writes_null_as_empty_and_requires_explicit_overwrite(
    spark, tmp_path
):
    df = frame(spark, "key string, n int", [("a", 1), ("b", None)])
    path = str(tmp_path / "out")
    write_delimited(df, path)
    with pytest.raises(AnalysisException):
        write_delimited(df, path, "|")
    assert sorted(read_text(path)) == ["a\t1", "b\t"]
    write_delimited(df, path, "|", REPLACE)
    assert sorted(read_text(path)) == ["a|1", "b|"]


@pytest.fixture
def shared_folder(spark, tmp_path):
    """Return a session whose checkpoint directory already contains an unrelated file."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, write_files(tmp_path, other=["kept"]))
    return session


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(
    shared_folder, tmp_path
):
    first, second = (materialize(shared_folder.range(3)) for _ in range(2))
    first.discard()
    assert [path.name for path in tmp_path.glob("*/table-*")] == [
        Path(second.folder.uri).name
    ]
    assert rows(second.frame) == [(0,), (1,), (2,)]
    release_scratch(shared_folder)
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_scratch_allocation_on_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch.allocate_scratch_folder(cluster_session, "table")


@pytest.mark.parametrize(
    "wait_seconds", [30, 0], ids=["metrics arrive", "metrics are lost"]
)
def test_snapshot_reports_uncompressed_in_memory_size(spark, monkeypatch, wait_seconds):
    monkeypatch.setattr(scratch, "METRICS_WAIT_SECONDS", wait_seconds)
    wide_df = spark.range(100).selectExpr(
        "id", "map(1, array(struct(repeat('x', 10000) AS x))) AS m"
    )
    snapshot = materialize(wide_df, largest=F.max("id"))
    assert (snapshot.rows, snapshot.metrics) == (100, {"largest": 99})
    assert (
        1_000_000
        < snapshot.bytes
        == snapshot_stored_table(snapshot.frame).bytes
        < 1_100_000
    )
