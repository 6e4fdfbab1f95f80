"""Defaults and output formatting shared by all queries."""

from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame

from tidemark.functions.keys import hex_text
from tidemark.functions.sql import quote_identifier
from tidemark.functions.times import utc_clock
from tidemark.operators.calendar import Calendar

# The reporting calendar, the latest run date and the date used for sample as-of queries.
CALENDAR = Calendar(start=date(2022, 1, 1), days=181)
RUN_DATE = date(2022, 6, 30)
SAMPLE_DATE = date(2022, 1, 15)

_DISPLAY_FORMATTERS = {"binary": hex_text, "timestamp": utc_clock}


def format_for_display(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (default: all), converting binary keys to hex and timestamps to UTC."""
    dtypes = dict(df.dtypes)
    column_formatters = [
        (_DISPLAY_FORMATTERS.get(dtypes[name], str), quote_identifier(name))
        for name in columns or dtypes
    ]
    return df.selectExpr(
        *(f"{formatter(column)} AS {column}" for formatter, column in column_formatters)
    )


def get_expected_sql(query_name: str) -> str | None:
    """Return the DuckDB SQL for a query's expected result, or None if there is no exact one."""
    sql_file = files("tidemark.queries") / "sql" / f"{query_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
