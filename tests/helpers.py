"""Test helpers for collecting results and comparing them with DuckDB query output."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from batchlens.analytics import family, matrix, recommender, text
from batchlens.operators import joins, lists, ordering, pairs
from batchlens.sources import batch_table
from batchlens.sources.tables import SCHEMAS, table_path


def frame(spark: SparkSession, schema: str, data: list[tuple]) -> DataFrame:
    """Create a small DataFrame from tuples. Naive timestamps are treated as UTC."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_lines_df(
    spark: SparkSession, *lines: str, file_name: str = "input.txt"
) -> DataFrame:
    return frame(
        spark, "file_name string, line string", [(file_name, line) for line in lines]
    )


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps converted to naive UTC."""
    return sorted(collect_ordered_rows(result), key=_sort_key)


def collect_ordered_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(result).columns)))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(
    monkeypatch: pytest.MonkeyPatch, on_plan: Callable[[str], object]
) -> None:
    """Call ``on_plan`` with the physical plan of every Parquet write, including scratch tables."""
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        on_plan(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _to_arrow(result)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(rows(actual), rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def shrink_size_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower size thresholds so small inputs exercise the skewed-key and large-table code paths."""
    monkeypatch.setattr(batch_table, "MOST_FILES_PER_TASK", 1)
    monkeypatch.setattr(batch_table, "MOST_FOLDERS", 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "LOOKUP_SLICE_ROWS", 2)
    monkeypatch.setattr(joins, "TILE_ROWS", 2)
    monkeypatch.setattr(joins, "MAX_SPLIT_KEYS", 5)
    monkeypatch.setattr(lists, "SEGMENT_ROWS", 2)
    monkeypatch.setattr(ordering, "EXPANSION_ROWS", 2)
    monkeypatch.setattr(pairs, "HUB_MEMBERS", 3)
    monkeypatch.setattr(pairs, "FOLDED_MEMBERS", 1)
    monkeypatch.setattr(family, "COPIES_PER_ROW", 2)
    monkeypatch.setattr(matrix, "ZERO_FILL_COLUMNS", 2)
    monkeypatch.setattr(pairs, "BROADCAST_PAIRS_BYTES", -1)
    monkeypatch.setattr(recommender, "HEAD_PARTNERS", (4, 11))
    monkeypatch.setattr(recommender, "MOST_BOUNDED_ITEMS", 8)
    monkeypatch.setattr(recommender.Recommender, "_is_worth_bounding", lambda *_: True)
    monkeypatch.setattr(text, "POSTING_SEGMENT_BITS", 1)


def write_files(folder: Path, **files: list[str]) -> str:
    """Write each list of lines to a text file and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def read_text(folder: Path | str) -> list[str]:
    """Read the lines of all part files in an output directory, in file name order."""
    parts = sorted(Path(folder).glob("part-*"))
    return [line for part in parts for line in part.read_text("utf-8").split("\n")[:-1]]


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def _schema_signature(table: pa.Table) -> list[tuple[str, object]]:
    def type_signature(data_type: pa.DataType) -> object:
        if pa.types.is_list(data_type):
            return [type_signature(data_type.value_type)]
        if pa.types.is_struct(data_type):
            return {field.name: type_signature(field.type) for field in data_type}
        return str(data_type)

    return [(field.name, type_signature(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> list[tuple]:
    """Return a sort key that puts nulls and NaN first and orders lists by their ``repr``."""
    return [
        (
            value is not None and value == value,
            value if _is_orderable(value) else repr(value),
        )
        for value in row
    ]


def _is_orderable(value: object) -> bool:
    return value is not None and value == value and not isinstance(value, list)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return got == pytest.approx(wanted, rel=1e-9, abs=1e-12, nan_ok=True)
    return got == wanted
