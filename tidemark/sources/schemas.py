"""Table schemas, with the length and NOT NULL constraints that Parquet doesn't enforce."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemark.functions.sql import literal


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is in code points for strings and bytes for binary."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False

    @property
    def violated(self) -> str:
        """A SQL predicate, never null, that is true if a row violates this column's constraints."""
        conditions = [f"{self.name} IS NULL"] if self.required else []
        if self.max_length is not None:
            conditions.append(f"coalesce(length({self.name}), 0) > {self.max_length}")
        return f"({' OR '.join(conditions) or 'false'})"

    def describe(self) -> str:
        length_suffix = "" if self.max_length is None else f"({self.max_length})"
        return f"{self.name} {self.type}{length_suffix}{' NOT NULL' if self.required else ''}"


class TableSchema:
    """The ordered columns of a table, with their constraints."""

    def __init__(self, *fields: Field):
        self.fields = fields
        self.names = [field.name for field in fields]
        self.types = {field.name: field.type for field in fields}
        self.ddl = ", ".join(f"{field.name} {field.type}" for field in fields)

    def describe(self) -> str:
        """Return a one-line description of the columns, their types and their constraints."""
        return ", ".join(field.describe() for field in self.fields)

    def violated(self, *columns: str) -> str:
        """Return a SQL predicate for a constraint violation in any of ``columns`` (default all)."""
        checked_fields = [
            field for field in self.fields if not columns or field.name in columns
        ]
        return f"({' OR '.join(field.violated for field in checked_fields)})"

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the declared column order and types, filling missing columns with null."""
        input_columns = {name.lower() for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({field.name if field.name in input_columns else 'NULL'} AS {field.type})"
                f" AS {field.name}"
                for field in self.fields
            )
        )

    def enforce(self, df: DataFrame) -> DataFrame:
        """Like :meth:`conform`, but a null in a required column fails the job that reads it."""
        return self.conform(df).selectExpr(
            *(
                (
                    f"coalesce({field.name}, raise_error('{field.name} must not be null'))"
                    f" AS {field.name}"
                    if field.required
                    else field.name
                )
                for field in self.fields
            )
        )

    def profile(self, df: DataFrame) -> DataFrame:
        """Compute each declared column's null count, violation count and max length in one scan."""
        input_columns = {name.lower() for name in df.columns}
        stats_exprs = [f"""struct(
                {literal(field.name)} AS column_name,
                {position} AS column_position,
                {field.name in input_columns} AS is_present,
                count_if({field.name} IS NULL) AS null_count,
                count_if({field.violated}) AS violation_count,
                {f"max(length({field.name}))" if field.max_length else "int(NULL)"} AS max_length
            )""" for position, field in enumerate(self.fields, start=1)]
        summary_df = self.conform(df).selectExpr(
            f"array({', '.join(stats_exprs)}) AS findings"
        )
        return summary_df.selectExpr("inline(findings)")


_HASH_KEY = Field("dv_hashkey_hub_account", "binary", max_length=20)
_ORDINAL = Field("sequence_number", "bigint", required=True)
_FILE_NAME = Field("log_file_name", "string", max_length=100)
_ROW_ID = Field("log_file_row_id", "bigint")
_LOAD_TIME = Field("load_ltz", "timestamp")
_EVENT_TIME = Field("datetime_iso8601", "timestamp_ntz")
_EVENT = Field("user_event", "string", max_length=25)
_LOGIN = Field("user_login", "string", max_length=100)
_ADDRESS = Field("ip_address", "string", max_length=100)
_SNAPSHOT_DATE = Field("snapshotdate", "date")

PAYLOAD = TableSchema(_EVENT_TIME, _EVENT, _LOGIN, _ADDRESS)
LOG = TableSchema(_FILE_NAME, _ROW_ID, _LOAD_TIME, *PAYLOAD.fields)
LANDED_LINES = TableSchema(_FILE_NAME, _ROW_ID, _LOAD_TIME, Field("raw_line", "string"))

PIT = TableSchema(_HASH_KEY, *LOG.fields, _SNAPSHOT_DATE)
SNOPIT = TableSchema(_HASH_KEY, _ORDINAL, *LOG.fields, _SNAPSHOT_DATE)
SLIM_PIT = TableSchema(_HASH_KEY, _FILE_NAME, _LOAD_TIME, _SNAPSHOT_DATE)
SLIM_SNOPIT = TableSchema(_HASH_KEY, _ORDINAL, _FILE_NAME, _LOAD_TIME, _SNAPSHOT_DATE)

NETWORK_SATELLITE = TableSchema(
    _HASH_KEY, _ORDINAL, _FILE_NAME, _LOAD_TIME, _EVENT_TIME, _ADDRESS
)
LOGIN_SATELLITE = TableSchema(
    _HASH_KEY, _ORDINAL, _FILE_NAME, _LOAD_TIME, _EVENT, _LOGIN
)

REQUESTS = TableSchema(
    Field("request_id", "bigint"), _FILE_NAME, Field("as_of_ltz", "timestamp")
)
RUNS = TableSchema(
    Field("run_id", "bigint"),
    Field("target_table", "string"),
    _SNAPSHOT_DATE,
    Field("started_at", "timestamp"),
    Field("finished_at", "timestamp"),
    Field("run_status", "string"),
)
FISCAL_PERIODS = TableSchema(
    Field("period_end", "date"),
    Field("period_start", "date"),
    Field("fiscal_year", "int"),
    Field("fiscal_quarter", "int"),
    Field("fiscal_period", "int"),
)
