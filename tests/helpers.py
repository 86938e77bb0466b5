"""Test helpers for writing small tables, querying them with DuckDB and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from eventlearn import settings
from eventlearn.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def add_file(data_dir, table_name: str, rows) -> None:
    """Append tuples or an Arrow table to an input table as a new Parquet part file."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table_name].split(","))
        ]
    )
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir, **tables) -> str:
    for table_name, rows in tables.items():
        add_file(data_dir, table_name, rows)
    return str(data_dir)


def read_arrow_table(data_dir, table_name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet"))


def read_records(data_dir, table_name: str) -> list[dict]:
    return read_arrow_table(data_dir, table_name).to_pylist()


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {table_name} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, an Arrow table or a list of rows to a list of tuples."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def max_partition_size(df) -> int:
    return max(df.rdd.glom().map(len).collect())


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value, 6))
    return 2, value


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, comparing doubles within ``tolerance``."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df, data_dir, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected)


@contextmanager
def configured(spark, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_limits(spark, **values):
    """Temporarily lower size limits, such as ``rows_per_task=50``, so small inputs exercise large-data code paths."""
    return configured(
        spark,
        {getattr(settings, name.upper()).key: value for name, value in values.items()},
    )
