"""Writers for delimited text and Parquet output.

``mode`` is the Spark save mode: ``errorifexists`` fails without modifying an existing directory,
``append`` adds to it and ``overwrite`` replaces it. A directory is modified only if it contains
nothing but Spark output, so a mistyped path cannot destroy unrelated files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.sources.filesystem import Location

REPLACE = "overwrite"
APPEND = "append"
FAIL_IF_EXISTS = "errorifexists"

# Name prefixes of the entries in a Spark output directory, excluding partition directories.
_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".spark-staging-")


class UnsafeOverwriteError(FileExistsError):
    """Raised when the target directory contains anything other than previous Spark output."""


def write_delimited(
    df: DataFrame, path: str, sep: str = "\t", mode: str = FAIL_IF_EXISTS
) -> None:
    """Write each row as one line of unquoted fields, with nulls as empty fields.

    Sort order is preserved: reading the output files in name order gives globally sorted rows.
    """
    _check_safe_to_overwrite(df, path, mode)
    fields = [F.coalesce(df[name].cast("string"), F.lit("")) for name in df.columns]
    df.select(F.concat_ws(sep, *fields)).write.mode(mode).text(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = FAIL_IF_EXISTS,
) -> None:
    """Write a Parquet table partitioned by the ``partition_by`` columns.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    _check_safe_to_overwrite(df, path, mode, partition_by)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)


def _check_safe_to_overwrite(
    df: DataFrame, path: str, mode: str, partition_by: Sequence[str] = ()
) -> None:
    if mode.lower() not in (REPLACE, APPEND):
        return
    allowed_prefixes = _OUTPUT_PREFIXES + tuple(f"{name}=" for name in partition_by)
    for name in Location(df.sparkSession, path).names():
        if not name.startswith(allowed_prefixes):
            raise UnsafeOverwriteError(
                f"not replacing {path}: {name} is not earlier output"
            )
