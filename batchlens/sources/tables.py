"""Input table schemas and loading. Each table is ``<table>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "file_name string, line string"
_INGESTED_LINES_SCHEMA = "file_name string, arrived_at timestamp, line string"

SCHEMAS = {
    "access_log": _INGESTED_LINES_SCHEMA,
    "call_lines": _LINES_SCHEMA,
    "documents": "doc_id bigint, text string",
    "family_links": "child string, parent string",
    "mail_lines": _INGESTED_LINES_SCHEMA,
    "mail_pages": "page_id bigint, html string",
    "matrix_cells": "matrix_tag string, row_idx bigint, col_idx bigint, cell_value double",
    "number_lines": _LINES_SCHEMA,
    "ratings": "user_id bigint, item_id bigint, rating double, rated_epoch bigint",
    "text_lines": _LINES_SCHEMA,
    "tower_lines": _INGESTED_LINES_SCHEMA,
    "tracked_pages": "page_path string",
    "weather_lines": _LINES_SCHEMA,
}

LINE_TABLES = [
    name
    for name, schema in SCHEMAS.items()
    if schema in (_LINES_SCHEMA, _INGESTED_LINES_SCHEMA)
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Timestamps without a time zone are treated as UTC."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
