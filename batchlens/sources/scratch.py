"""Intermediate tables materialized in the shared directory set by ``spark.checkpoint.dir``.

A materialized table truncates lineage, survives executor loss and has a measured size, which
determines whether it can be broadcast.
"""

from __future__ import annotations

import atexit
import re
import tempfile
import threading
import time
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from batchlens.session import is_local
from batchlens.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
METRICS_WAIT_SECONDS = 30

# Each running application's scratch directories, keyed by shared root.
_application_folders = WeakKeyDictionary[SparkContext, dict[str, TemporaryFolder]]()
_lock = threading.Lock()

# Tracks the tables materialized during a run_with_scratch_cleanup call.
_written_folders = ContextVar[list[TemporaryFolder]]("written")

_COSTLY_STEP = re.compile(
    r"(?m)^[ :+-]*\w*(Join|Aggregate|Window|Repartition|Python|Pandas|Arrow)"
)


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame backed by a materialized table, with its measured size and other metrics.

    After ``select`` or ``where`` the size is an upper bound.
    """

    frame: DataFrame
    rows: int
    bytes: int
    metrics: dict[str, Any]
    folder: TemporaryFolder | None = None

    def select(self, *columns: str) -> Snapshot:
        return replace(self, frame=self.frame.select(*columns), folder=None)

    def where(self, condition: Column | str) -> Snapshot:
        return replace(self, frame=self.frame.where(condition), folder=None)

    def rename(self, **new_names: str) -> Snapshot:
        """Rename columns simultaneously."""
        columns = (new_names.get(name, name) for name in self.frame.columns)
        return replace(self, frame=self.frame.toDF(*columns), folder=None)

    def discard(self) -> None:
        """Delete a table written by :func:`materialize`. It must not be read afterwards."""
        if self.folder is not None:
            self.folder.remove()


def materialize(frame: DataFrame, **metrics: Column) -> Snapshot:
    """Write a DataFrame to scratch space, computing the ``metrics`` aggregates during the write."""
    spark = frame.sparkSession
    folder = allocate_scratch_folder(spark, "table")
    _written_folders.get([]).append(folder)
    observation = Observation()
    aggregates = [
        *_size_aggregates(frame),
        *(value.alias(name) for name, value in metrics.items()),
    ]
    frame.observe(observation, *aggregates).write.parquet(folder.uri)
    stored_df = spark.read.schema(frame.schema).parquet(folder.uri)
    if _wait_for_metrics(observation):
        stats = dict(observation.get)
    else:
        stats = stored_df.agg(*aggregates).first().asDict()
    return Snapshot(stored_df, stats.pop("rows"), stats.pop("bytes"), stats, folder)


def run_with_scratch_cleanup(compute: Callable[[], Snapshot]) -> Snapshot:
    """Run ``compute`` and return the snapshot it materializes, deleting its intermediate tables."""
    outer_folders = _written_folders.get([])
    new_folders = []
    token = _written_folders.set(new_folders)
    try:
        result = compute()
        outer_folders.append(new_folders.pop(new_folders.index(result.folder)))
        return result
    finally:
        _written_folders.reset(token)
        for folder in new_folders:
            folder.remove()


def snapshot_stored_table(stored_df: DataFrame) -> Snapshot:
    """Create a snapshot of a DataFrame already backed by a stored table, without copying it."""
    row_count, size_bytes = stored_df.agg(*_size_aggregates(stored_df)).first()
    return Snapshot(stored_df, row_count, size_bytes, {})


def materialize_if_expensive(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame only if its plan contains joins, shuffles or Python execution."""
    is_expensive = _COSTLY_STEP.search(
        frame._jdf.queryExecution().optimizedPlan().toString()
    )
    return materialize(frame).frame if is_expensive else frame


def union_snapshots(snapshots: Sequence[Snapshot]) -> Snapshot:
    """Union materialized tables with the same schema in a single scan."""
    first_df = snapshots[0].frame
    paths = [snapshot.folder.uri for snapshot in snapshots]
    return Snapshot(
        first_df.sparkSession.read.schema(first_df.schema).parquet(*paths),
        sum(snapshot.rows for snapshot in snapshots),
        sum(snapshot.bytes for snapshot in snapshots),
        {},
    )


def allocate_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Return an unused path accessible to all executors, valid until the application exits."""
    with _lock:
        root = _get_shared_root(spark)
        folders = _application_folders.setdefault(spark.sparkContext, {})
        if root not in folders:
            folders[root] = TemporaryFolder(spark, root, "batchlens")
            folders[root].remove_at_exit()
        return TemporaryFolder(spark, folders[root].uri, purpose)


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch space. Call only when no earlier result is still needed."""
    with _lock:
        for folder in _application_folders.pop(spark.sparkContext, {}).values():
            folder.remove()


def _wait_for_metrics(observation: Observation) -> bool:
    """Poll for observed metrics and return whether they arrived before the timeout.

    A busy cluster may drop the metrics event, in which case ``Observation.get`` would hang.
    """
    deadline = time.monotonic() + METRICS_WAIT_SECONDS
    future = observation._jo.future()
    while time.monotonic() < deadline:
        if future.isCompleted():
            return True
        time.sleep(0.002)
    return False


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return a root for local sessions with no checkpoint directory. It is deleted at exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="batchlens-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return Path(temp_dir.name).as_uri()


def _size_aggregates(frame: DataFrame) -> tuple[Column, Column]:
    row_bytes = " + ".join(
        _size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    return F.expr("count(1) AS rows"), F.expr(
        f"coalesce(sum(8L + {row_bytes}), 0L) AS bytes"
    )


def _size_sql(value: str, data_type: DataType) -> str:
    """Build SQL estimating a value's in-memory bytes, which compressed file sizes understate."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _size_sql(f"{value}.`{field.name}`", field.dataType) for field in data_type
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _size_sql("element", data_type.elementType)
        if "element" not in element_size:
            return f"24L + ({element_size}) * coalesce(array_size({value}), 0)"
        return f"24L + coalesce(aggregate({value}, 0L, (size, element) -> size + {element_size}), 0)"
    if isinstance(data_type, MapType):
        keys_size = _size_sql(f"map_keys({value})", ArrayType(data_type.keyType))
        return f"{keys_size} + {_size_sql(f'map_values({value})', ArrayType(data_type.valueType))}"
    return "24L" if isinstance(data_type, DecimalType) else "8L"
