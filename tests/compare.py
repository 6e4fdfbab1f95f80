"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same files."""

from pathlib import Path

import duckdb
import pyarrow as pa

from tidemark.sources.inputs import SCHEMAS


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        path_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{path_pattern}')"
        )
    return connection


def assert_matches_sql(actual: pa.Table, expected_sql: str, folder: str) -> None:
    """Assert that ``actual`` has the same schema and rows as the result of ``expected_sql``.

    Column names, types and order must match. Row order is ignored, but duplicate counts must match.
    """
    with connect_duckdb(folder) as connection:
        connection.register("actual", actual)
        connection.execute(f"CREATE TABLE expected AS {expected_sql}")
        schemas = [
            [
                column[:2]
                for column in connection.execute(f"DESCRIBE {table}").fetchall()
            ]
            for table in ("actual", "expected")
        ]
        assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
        extra_rows = connection.execute(
            "FROM actual EXCEPT ALL FROM expected LIMIT 3"
        ).fetchall()
        missing_rows = connection.execute(
            "FROM expected EXCEPT ALL FROM actual LIMIT 3"
        ).fetchall()
        assert (
            not extra_rows and not missing_rows
        ), f"surplus: {extra_rows}\nmissing: {missing_rows}"
