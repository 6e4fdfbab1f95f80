"""Shared types that describe operator inputs.

Two column names are fixed throughout: ``snapshotdate`` identifies a snapshot and
``sequence_number`` is a version's ordinal within its entity. All other column names are supplied by
the caller and must be plain lowercase SQL identifiers.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class EntitySpec:
    """Names of the columns that identify an entity and order its versions."""

    business_key: str
    hash_key: str
    load_time: str
    row_id: str


ACCOUNT = EntitySpec(
    business_key="log_file_name",
    hash_key="dv_hashkey_hub_account",
    load_time="load_ltz",
    row_id="log_file_row_id",
)


@dataclass(frozen=True)
class Satellite:
    """A history table and the payload columns to select from it.

    ``name`` prefixes the columns that are derived per satellite, as in ``network_load_ltz``.
    """

    name: str
    rows: DataFrame
    payload: tuple[str, ...] = ()

    def showing(self, *columns: str) -> Satellite:
        """Return a copy of this satellite with its payload restricted to ``columns``."""
        return replace(
            self, payload=tuple(name for name in self.payload if name in columns)
        )


class IntegrityError(RuntimeError):
    """Raised when a job's output fails post-write validation."""
