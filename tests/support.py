"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from io import SEEK_END
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.plain_sql import build_sql_query
from tallyhouse.sources.tables import SCHEMAS


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are filled with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition against the tables in ``data_dir``."""
    return run_sql(data_dir, build_sql_query(name))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows sorted by their non-float values, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = (
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns, types and rows, comparing floats with a small tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert collect_sorted_rows(actual) == [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in collect_sorted_rows(expected)
    ]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in table.schema
    ]


def list_data_files(folder: str | Path) -> set[Path]:
    """Return the Parquet files under ``folder``. Spark uses new file names for each write, so this detects rewrites."""
    return {path.relative_to(folder) for path in Path(folder).rglob("part-*.parquet")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final adaptive query execution (AQE) plan. Subqueries are not supported."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def count_shuffled_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the shuffle records its Spark jobs write, using the session's event log."""
    return sum(collect_task_metrics(spark, "Shuffle Records Written", action))


def collect_task_metrics(
    spark: SparkSession, metric_name: str, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and read the named metric for each of its tasks from the session's event log."""
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    with log_path.open("rb") as log_file:
        listener_bus.waitUntilEmpty()
        log_file.seek(0, SEEK_END)
        action()
        listener_bus.waitUntilEmpty()
        return list(
            map(int, re.findall(rf'"{metric_name}":(\d+)'.encode(), log_file.read()))
        )


def random_hex(seed: int, size: int) -> str:
    """Generate a random hex string for synthetic data that resists shuffle compression."""
    return Random(seed).randbytes(size // 2).hex()
