"""A partitioned Parquet table with atomic, idempotent batch commits.

Overwriting partitions in place loses data if a run fails midway, so each batch writes its changes
to a new directory and then commits a small JSON manifest listing the table's current directories::

    <table>/data/<unique name>/part=<value>/*.parquet
    <table>/commits/<number>.json
    <table>/batches/id-<batch id>/<number>.json    (finds a batch's commit without listing them all)

A run that fails before committing leaves the table unchanged, and an already committed batch id is
skipped on retry. A table supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchlens.sources.filesystem import Location
from batchlens.sources.key_filter import PAGE_ROWS, build_key_filter
from batchlens.sources.scratch import materialize

# Rebalance writes to more partitions than this, so tasks don't each write a file per partition.
MOST_FILES_PER_TASK = 8

# Once a partition has this many directories, compact the newer ones before adding another.
MOST_FOLDERS = 16

# Bucketing lets a small batch prune part of a table. Many tasks can read or write each bucket.
DEFAULT_BUCKETS = 8

_PART = "part"

PartitionFolders = dict[str, list[str]]


class _Commit(NamedTuple):
    batch_id: str | None
    folders: PartitionFolders
    written: PartitionFolders
    emptied: list[str]


class BatchTable:
    """A table at ``path``, partitioned by the SQL expression ``partition`` (date, number or code).

    ``merge`` maps columns to associative SQL aggregates. Rows that match on all other columns are
    merged on read and filtered by the predicate ``keep``, so a batch only appends its deltas.

    ``rules`` describes any settings the data depends on. Like the options above, it must be the
    same every time the table is opened, which prevents silently inconsistent batches.

    Files are sorted by the ``lookup_by`` column, so a lookup of a few keys skips most Parquet
    pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str,
        rules: str = "",
        merge: Mapping[str, str] | None = None,
        keep: str = "true",
        buckets: int = 1,
        lookup_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._data = Location(spark, f"{path}/data")
        self._commits = Location(spark, f"{path}/commits")
        self._claims = Location(spark, f"{path}/batches")
        self._schema = StructType.fromDDL(schema)
        self._known_commits = 0
        self.partition = partition
        self.lookup_by = lookup_by
        self._definition = {
            "schema": schema,
            "partition": partition,
            "rules": rules,
            "merge": dict(merge or {}),
            "keep": keep,
            "buckets": buckets,
        }

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BatchTable:
        """Open an existing table using the definition stored in its first commit."""
        first_commit = Location(spark, f"{path}/commits/{_commit_file_name(0)}")
        if not first_commit.exists():
            raise FileNotFoundError(f"no batch has been loaded into {path}")
        return cls(spark, path, **first_commit.read_json()["definition"])

    @classmethod
    def hashed(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        buckets: int = DEFAULT_BUCKETS,
        merge: Mapping[str, str] | None = None,
    ) -> BatchTable:
        """Return a table hash-bucketed by the ``key`` columns, for data with no natural partition.

        Files are sorted by the first key column. An existing table keeps its bucket count.
        """
        if Location(spark, f"{path}/commits/{_commit_file_name(0)}").exists():
            buckets = cls.open(spark, path).buckets
        partition = f"pmod(xxhash64({key}), {buckets})"
        sort_key = key.partition(",")[0]
        return cls(
            spark,
            path,
            schema,
            partition,
            merge=merge,
            buckets=buckets,
            lookup_by=sort_key,
        )

    @property
    def buckets(self) -> int:
        return self._definition["buckets"]

    def has(self, batch_id: str) -> bool:
        """Return whether a batch has been committed."""
        return self._number_of(batch_id) is not None

    def batches(self) -> list[str]:
        """Return the ids of all committed batches, oldest first."""
        return [self._load(version).batch_id for version in range(self._count())]

    def partitions(self) -> list[str]:
        """Return the values of the partitions that contain files, as strings."""
        return sorted(self._latest().folders)

    def changed_by(self, batch_id: str) -> list[str]:
        """Return the partitions modified by a committed batch."""
        commit = self._load(self._number_of(batch_id))
        return sorted({*commit.written, *commit.emptied})

    def share_written_by(self, batch_id: str) -> float:
        """Return the bytes a batch wrote as a fraction of the partitions it wrote to."""
        commit = self._load(self._number_of(batch_id))
        written_bytes, total_bytes = (
            sum(
                (self._data / name).size()
                for part in commit.written
                for name in folders[part]
            )
            for folders in (commit.written, commit.folders)
        )
        return written_bytes / total_bytes if total_bytes else 1.0

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the latest version of the table, optionally limited to the given partitions."""
        return self._scan(self._latest().folders, partitions)

    def near(self, rows: DataFrame) -> Column:
        """Build a pushdown filter that matches at least the ``lookup_by`` keys in ``rows``."""
        return build_key_filter(rows, self.lookup_by) if self.lookup_by else F.lit(True)

    def read_before(
        self, batch_id: str, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the table as of the version just before a batch was committed."""
        return self._scan(self._load(self._number_of(batch_id) - 1).folders, partitions)

    def read_written_by(self, batch_id: str) -> DataFrame:
        """Read the rows written by a committed batch."""
        return self._scan(self._load(self._number_of(batch_id)).written)

    def append(self, batch_id: str, rows: DataFrame) -> None:
        """Append rows without modifying existing ones."""
        self._commit(batch_id, rows, emptied=[], partitions_hit=self.buckets)

    def append_new(self, batch_id: str, rows: DataFrame) -> None:
        """Append the distinct ``rows`` not already in the table. They must not contain nulls."""
        if self.has(batch_id):
            return
        partition_values = F.collect_set(F.expr(self.partition).cast("string"))
        staged = materialize(rows.to(self._schema).distinct(), touched=partition_values)
        affected_partitions = list(staged.metrics["touched"])
        existing_df = self.read(affected_partitions).where(self.near(staged.frame))
        new_df = staged.frame.join(existing_df, self._schema.names, "left_anti")
        self._commit(
            batch_id, new_df, emptied=[], partitions_hit=len(affected_partitions)
        )
        staged.discard()

    def replace(
        self, batch_id: str, rows: DataFrame, partitions: Iterable[object]
    ) -> None:
        """Atomically truncate the given partitions and append rows."""
        emptied = sorted(map(str, partitions))
        self._commit(batch_id, rows, emptied, partitions_hit=len(emptied))

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned data directories. Expire them only while no load runs."""
        referenced = {
            name for names in self._latest().folders.values() for name in names
        }
        return [
            f"{self._data.uri}/{name}"
            for attempt_id in self._data.names()
            for (name,) in self._folders_of(attempt_id).values()
            if name not in referenced
        ]

    def _commit(
        self, batch_id: str, rows: DataFrame, emptied: list[str], partitions_hit: int
    ) -> None:
        if self.has(batch_id):
            return
        previous = self._latest().folders
        folders = self._compacted(
            {part: previous[part] for part in previous.keys() - emptied}
        )
        written = self._write(self._merged(rows.to(self._schema)), partitions_hit)
        for part, names in written.items():
            folders[part] = folders.get(part, []) + names

        file_name = _commit_file_name(self._count())
        marker_dir = self._claims_of(batch_id)
        if not (marker_dir / file_name).exists():
            marker_dir.publish_json(file_name, batch_id)
        commit = _Commit(batch_id, folders, written, emptied)
        self._commits.publish_json(
            file_name, {"definition": self._definition, **commit._asdict()}
        )

    def _compacted(self, folders: PartitionFolders) -> PartitionFolders:
        """Compact fragmented partitions.

        Leading directories that are larger than all later ones combined are not rewritten.
        """
        retained, to_compact = dict(folders), {}
        for part, names in folders.items():
            if len(names) >= MOST_FOLDERS:
                sizes = [(self._data / name).size() for name in names]
                start = 0
                while start < len(names) - 2 and sizes[start] > sum(sizes[start + 1 :]):
                    start += 1
                retained[part], to_compact[part] = names[:start], names[start:]
        if to_compact:
            for part, names in self._write(
                self._scan(to_compact), len(to_compact)
            ).items():
                retained[part] += names
        return {part: names for part, names in retained.items() if names}

    def _write(self, rows: DataFrame, partitions_hit: int) -> PartitionFolders:
        attempt_id = uuid.uuid4().hex
        df = rows.withColumn(_PART, F.expr(self.partition))
        if partitions_hit > MOST_FILES_PER_TASK:
            df = df.hint("rebalance", _PART)
        options = {}
        if self.lookup_by:
            df = df.sortWithinPartitions(_PART, self.lookup_by)
            options = {"parquet.page.row.count.limit": PAGE_ROWS}
        df.write.options(**options).partitionBy(_PART).parquet(
            f"{self._data.uri}/{attempt_id}"
        )
        return self._folders_of(attempt_id)

    def _folders_of(self, attempt_id: str) -> PartitionFolders:
        return {
            unquote(name.removeprefix(f"{_PART}=")): [f"{attempt_id}/{name}"]
            for name in (self._data / attempt_id).names()
            if name.startswith(f"{_PART}=")
        }

    def _scan(
        self, folders: PartitionFolders, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        selected = sorted(
            folders if partitions is None else folders.keys() & map(str, partitions)
        )
        paths = [
            f"{self._data.uri}/{name}" for part in selected for name in folders[part]
        ]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return self._merged(df) if len(paths) > len(selected) else df

    def _merged(self, rows: DataFrame) -> DataFrame:
        merge = self._definition["merge"]
        if not merge:
            return rows
        grouped = rows.groupBy(*(name for name in rows.columns if name not in merge))
        merged = grouped.agg(
            *(F.expr(aggregate).alias(name) for name, aggregate in merge.items())
        )
        return merged.where(self._definition["keep"]).select(*rows.columns)

    def _claims_of(self, batch_id: str) -> Location:
        return self._claims / f"id-{quote(batch_id, safe='')}"

    def _number_of(self, batch_id: str) -> int | None:
        """Return a batch's commit version, or None if it has not been committed.

        A marker is written before its commit, so it is valid only if that commit has this batch id.
        """
        for name in self._claims_of(batch_id).json_names():
            version = int(name.removesuffix(".json"))
            if version < self._count() and self._load(version).batch_id == batch_id:
                return version
        return None

    def _count(self) -> int:
        """Count the commits using exponential search from the last known one."""
        step = 1
        while step:
            if (
                self._commits / _commit_file_name(self._known_commits + step - 1)
            ).exists():
                self._known_commits, step = self._known_commits + step, step * 2
            else:
                step //= 2
        return self._known_commits

    def _latest(self) -> _Commit:
        return self._load(self._count() - 1)

    def _load(self, version: int) -> _Commit:
        if version < 0:
            return _Commit(None, {}, {}, [])
        manifest = (self._commits / _commit_file_name(version)).read_json()
        definition = manifest.pop("definition")
        if definition != self._definition:
            raise ValueError(f"the table is {definition}, not {self._definition}")
        return _Commit(**manifest)


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
