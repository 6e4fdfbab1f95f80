"""SQL literals and other general-purpose SQL helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Strings that may need escaping are hex-encoded."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"CAST('{value}' AS DOUBLE)"
        case datetime():
            return f"TIMESTAMP '{value.astimezone().isoformat()}'"
        case date():
            return f"DATE '{value}'"
        case bytes() | bytearray():
            return f"X'{value.hex()}'"
        case str():
            is_safe = value.isidentifier()
            return (
                f"'{value}'"
                if is_safe
                else f"CAST({literal(value.encode())} AS STRING)"
            )
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Create a small DataFrame from rows, avoiding the Python workers of ``createDataFrame``."""
    row_literals = [f"({', '.join(map(literal, row))})" for row in rows]
    values = ", ".join(row_literals) or f"({', '.join('NULL' for _ in column_types)})"
    columns = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    )
    return spark.sql(
        f"SELECT {columns} FROM VALUES {values} AS given({', '.join(column_types)}) WHERE {bool(row_literals)}"
    )


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def is_in(column: str, values: Iterable) -> str:
    """Build a null-safe ``IN`` predicate; ``values`` may be empty or include ``None``."""
    values = set(values)
    in_list = ", ".join(literal(value) for value in sorted(values - {None}))
    predicates = [f"{column} IN ({in_list})"] if in_list else []
    if None in values:
        predicates.append(f"{column} IS NULL")
    return f"({' OR '.join(predicates) or 'false'})"


def all_not_null(*columns: str) -> str:
    """Build a predicate that is true when none of the columns is null."""
    return f"({' AND '.join(f'{column} IS NOT NULL' for column in columns)})"


def struct(*columns: str) -> str:
    """Combine columns into a struct, which sorts by its fields from left to right, nulls first."""
    return f"struct({', '.join(columns)})"


def search_sorted(value: str, sorted_array: str, size: int) -> str:
    """Count the elements <= ``value`` in an ascending array of ``size``, using binary search."""
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(max(size.bit_length(), 1)))
    )
    next_rank = (
        f"if(get({sorted_array}, _rank + _step - 1) <= {value}, _rank + _step, _rank)"
    )
    return f"aggregate(array({steps}), 0, (_rank, _step) -> {next_rank})"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``agg`` and ``groupBy``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    union_df, *other_dfs = dfs
    for df in other_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df
