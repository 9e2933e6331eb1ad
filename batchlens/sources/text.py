"""Readers for headerless text files. Each accepts one or more files, directories or globs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchlens.functions.text import split_fields

Paths = str | Sequence[str]


class UnknownFileError(ValueError):
    """Raised when an input file's layout cannot be determined from its name."""


def scan_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines as ``(file_name, arrived_at, line)``, using file modification time as arrival."""
    return normalize_text_source(spark.read.text(listed(paths)))


def normalize_text_source(source_df: DataFrame) -> DataFrame:
    """Project a batch or streaming text source to the :func:`scan_lines` schema."""
    return source_df.select(
        _file_name(),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )


def scan_whole_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each file as one ``(file_id, text)`` row, deduplicating overlapping paths.

    The id is a 64-bit hash of the file's full path, so it is stable across runs.
    """
    input_paths = listed(paths)
    files_df = spark.read.text(input_paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")
    )
    if len(input_paths) > 1:
        files_df = files_df.dropDuplicates(["path"])
    return files_df.select(F.xxhash64("path").alias("file_id"), "text")


def scan_key_value(spark: SparkSession, paths: Paths, sep: str = "\t") -> DataFrame:
    """Read lines as ``(key, value)`` pairs using :func:`split_key_value`."""
    return split_key_value(scan_lines(spark, paths), sep)


def split_key_value(lines_df: DataFrame, sep: str = "\t") -> DataFrame:
    """Split at the first separator. Without one, the line is the key and the value is empty."""
    parts = split_fields("line", sep, 1)
    value = F.coalesce(F.get(parts, 1), F.lit(""))
    return lines_df.select(F.get(parts, 0).alias("key"), value.alias("value"))


def scan_delimited(
    spark: SparkSession, paths: Paths, sep: str, schema: str
) -> DataFrame:
    """Read unquoted fields by position. Extra fields are ignored; missing or invalid ones are null.

    Every line produces a row, even if blank, so valid and rejected counts reconcile with the input.
    """
    columns = StructType.fromDDL(schema)
    parts = split_fields("line", sep, len(columns))
    fields = [
        F.get(parts, index).try_cast(column.dataType).alias(column.name)
        for index, column in enumerate(columns)
    ]
    return scan_lines(spark, paths).select(fields)


def scan_by_filename(
    spark: SparkSession, paths: Paths, prefixes: Iterable[str]
) -> DataFrame:
    """Read lines and add a ``feed`` column containing the matching file name prefix.

    Files with no matching prefix are rejected from the file listing, before any data is read.
    """
    known_prefixes = tuple(prefixes)
    lines_df = scan_lines(spark, paths)
    for path in lines_df.inputFiles():
        if not unquote(path.rpartition("/")[2]).startswith(known_prefixes):
            raise UnknownFileError(
                f"the name of {path} must start with {' or '.join(known_prefixes)}"
            )
    return lines_df.withColumn("feed", match_file_prefix(known_prefixes))


def match_file_prefix(prefixes: Iterable[str]) -> Column:
    """Return the first prefix that ``file_name`` starts with, or null if none match."""
    return F.coalesce(
        *(F.when(F.col("file_name").startswith(p), F.lit(p)) for p in prefixes)
    )


def listed(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def _file_name() -> Column:
    # Spark reports the name percent-encoded, and url_decode would read a plus as a space.
    encoded = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded).alias("file_name")
