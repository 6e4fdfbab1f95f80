"""Quarantine invalid rows instead of failing the load or dropping them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemark.functions.sql import all_not_null, literal
from tidemark.sources.warehouse import BatchTable, Warehouse, compute_content_id


@dataclass(frozen=True)
class RowValidator:
    """Splits rows into valid and invalid. ``rejects`` is a SQL predicate that is never null."""

    rejects: str
    reason: str

    @classmethod
    def requiring(cls, *columns: str) -> RowValidator:
        return cls(f"NOT {all_not_null(*columns)}", f"missing_{'_or_'.join(columns)}")

    def accepted(self, df: DataFrame) -> DataFrame:
        return df.filter(f"NOT ({self.rejects})")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows with all their columns plus a ``reason`` column."""
        return df.filter(self.rejects).selectExpr(
            "*", f"{literal(self.reason)} AS reason"
        )


def get_quarantine_table(warehouse: Warehouse, table_name: str) -> BatchTable:
    """Return the table that stores the rows rejected from ``table_name``."""
    return warehouse.batches(f"{table_name}_quarantine")


def quarantine_rows(table: BatchTable, rejected_df: DataFrame) -> None:
    """Append rows under a content-based batch ID so that reruns are idempotent."""
    table.append(rejected_df, compute_content_id(rejected_df))
