"""Helpers for comparing Spark results with DuckDB reference results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from salesfolio.expected import expected_sql
from salesfolio.sources.schemas import SCHEMAS


def ask(source: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the warehouse at ``source``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def expected(source: str, name: str) -> pa.Table:
    return ask(source, expected_sql(name))


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(
            sorted((name, _to_hashable(field)) for name, field in value.items())
        )
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, float):
        return float(f"{value + 0.0:.11g}")
    return value


def assert_same_rows(actual_rows: list[dict], expected_rows: list[dict]) -> None:
    """Assert that both lists have the same rows in any order, counting duplicates. Only floats match approximately."""
    actual_counts = Counter(map(_to_hashable, actual_rows))
    expected_counts = Counter(map(_to_hashable, expected_rows))
    extra = sorted(map(repr, actual_counts - expected_counts))
    missing = sorted(map(repr, expected_counts - actual_counts))
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {str(extra[:2])[:2000]}\n"
        f"{len(missing)} missing rows, such as {str(missing[:2])[:2000]}"
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_dataframe_matches(actual_df: DataFrame, expected_table: pa.Table) -> None:
    """Assert that ``actual_df`` has the same columns, types and rows as ``expected_table``."""
    actual_schema = actual_df.schema.simpleString()
    expected_schema = from_arrow_schema(expected_table.schema, True).simpleString()
    assert (
        actual_schema == expected_schema
    ), f"the schema is\n{actual_schema}\ninstead of\n{expected_schema}"
    assert_same_rows(collect_records(actual_df), expected_table.to_pylist())


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, nulls last, for comparison with a hand-written list."""
    rows = [tuple(row) for row in df.selectExpr(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def list_data_files(folder: str) -> set[str]:
    """Return the relative paths of the Parquet files under ``folder``. Every write generates new file names."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}
