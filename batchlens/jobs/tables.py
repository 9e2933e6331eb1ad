"""Jobs that ingest raw files into a data directory and run named queries against it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchlens.analytics import input_quality
from batchlens.jobs.registry import job
from batchlens.plans import all_queries
from batchlens.records.family import read_links
from batchlens.records.mail_archive import read_pages
from batchlens.records.matrix import read_cells
from batchlens.records.ratings import read_ratings
from batchlens.sources.filesystem import Location
from batchlens.sources.sinks import REPLACE, write_table
from batchlens.sources.tables import SCHEMAS, load_table, table_path
from batchlens.sources.text import Paths, scan_lines, scan_whole_files

# Custom raw file readers by table. All other tables are read as plain lines.
_READERS: dict[str, Callable[[SparkSession, Paths], DataFrame]] = {
    "documents": lambda spark, paths: scan_whole_files(spark, paths).toDF(
        "doc_id", "text"
    ),
    "family_links": read_links,
    "mail_pages": read_pages,
    "matrix_cells": read_cells,
    "ratings": read_ratings,
    "tracked_pages": lambda spark, paths: scan_lines(spark, paths).selectExpr(
        "line AS page_path"
    ),
}


def read_raw(spark: SparkSession, table: str, inputs: Paths) -> DataFrame:
    """Read raw files into a DataFrame with the given table's schema."""
    df = _READERS.get(table, scan_lines)(spark, inputs)
    return df.to(StructType.fromDDL(SCHEMAS[table]))


@job
def ingest(spark: SparkSession, table: str, inputs: Paths, output: str) -> None:
    """Create or replace a table in the data directory OUTPUT from raw files."""
    write_table(read_raw(spark, table, inputs), table_path(output, table), mode=REPLACE)


@job
def query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a named query against a data directory and write its result as a Parquet table."""
    write_table(all_queries()[name](spark, data_dir), output, mode=REPLACE)


@job
def input_quality_report(spark: SparkSession, data_dir: str, output: str) -> None:
    """Report data quality per source file for any log, tower, weather, integer and mail tables.

    Writes the Parquet tables OUTPUT/report and OUTPUT/quarantine, the latter partitioned by source.
    """
    sources = {
        name: load_table(spark, data_dir, name)
        for name in input_quality.PARSERS
        if Location(spark, table_path(data_dir, name)).exists()
    }
    if not sources:
        raise FileNotFoundError(
            f"{data_dir} holds none of {', '.join(input_quality.PARSERS)}"
        )
    write_table(input_quality.file_report(sources), f"{output}/report", mode=REPLACE)
    write_table(
        input_quality.rejected_lines(sources),
        f"{output}/quarantine",
        ["source"],
        REPLACE,
    )
