"""Entity histories at full timestamp precision, for satellites with hash keys and sequence numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions.keys import fingerprint, hash_key
from tidemark.functions.sql import to_aliased_columns, union_by_name, struct
from tidemark.model import ACCOUNT, EntitySpec, Satellite
from tidemark.operators.asof import union_satellite_versions, version_columns
from tidemark.operators.numbering import collapse_duplicates, expand_duplicates
from tidemark.operators.ordered import GroupOrder


def as_of_join(
    probes: DataFrame,
    timestamp_col: str,
    satellites: Sequence[Satellite],
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Join each probe row to its entity's versions as of the row's ``timestamp_col``.

    Probes are matched by business key. Each satellite adds a struct column, which is null if no
    version existed yet. Probes and versions are unioned into one sorted timeline, so the cost
    scales with the sum of their sizes rather than the product.
    """
    key, load_time_col = spec.hash_key, spec.load_time
    versions = union_satellite_versions(satellites, spec)
    # Versions have a null _turn and sort first. It also lets probes with equal timestamps be split.
    keyed_probes = probes.selectExpr(
        f"{hash_key(spec.business_key)} AS {key}",
        f"{timestamp_col} AS {load_time_col}",
        f"{fingerprint(*probes.columns)} AS _turn",
        f"{struct(*probes.columns)} AS _probe",
    )
    order = GroupOrder.plan(
        union_by_name([keyed_probes, versions]), [key], [load_time_col, "_turn"]
    )
    if order.heavy_ties:
        keyed_probes = collapse_duplicates(keyed_probes)

    satellite_names = [satellite.name for satellite in satellites]
    timeline = union_by_name(
        [keyed_probes, _deduplicate_by_load_time(versions, satellite_names, spec)]
    )
    joined_df = order.fill_forward(timeline, satellite_names).filter(
        "_turn IS NOT NULL"
    )
    if order.heavy_ties:
        joined_df = expand_duplicates(joined_df)
    return joined_df.selectExpr("_probe.*", *satellite_names)


def build_version_intervals(
    satellite: Satellite, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Return SCD Type 2 intervals ``[valid_from, valid_to)`` for versions that were ever active."""
    history, order = _build_ordered_history([satellite], spec)
    return order.following(history, spec.load_time, into="valid_to").selectExpr(
        spec.hash_key,
        f"{satellite.name}.sequence_number",
        f"{spec.load_time} AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        *version_columns([satellite]),
    )


def merged_timeline(
    satellites: Sequence[Satellite], spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Merge satellites into one history per entity, with a row per interval of unchanged payload."""
    history, order = _build_ordered_history(satellites, spec)
    states = order.fill_forward(history, [satellite.name for satellite in satellites])
    changes = _filter_state_changes(states, order, struct(*version_columns(satellites)))
    return order.following(changes, spec.load_time, into="valid_to").selectExpr(
        spec.hash_key,
        f"{spec.load_time} AS valid_from",
        "valid_to",
        *version_columns(satellites),
    )


def drop_unchanged_versions(
    satellite: Satellite,
    passthrough_cols: Sequence[str] = (),
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Keep only versions that changed the payload, which suffice for any point-in-time query.

    ``passthrough_cols`` are included in the output but excluded from change detection.
    """
    extended_satellite = Satellite(
        satellite.name, satellite.rows, (*satellite.payload, *passthrough_cols)
    )
    history, order = _build_ordered_history([extended_satellite], spec)
    changes = _filter_state_changes(
        history, order, struct(*version_columns([satellite]))
    )
    return changes.selectExpr(spec.hash_key, f"{satellite.name}.*")


def _build_ordered_history(
    satellites: Sequence[Satellite], spec: EntitySpec
) -> tuple[DataFrame, GroupOrder]:
    """Return one row per entity and load time, and the ``GroupOrder`` that sorts those rows."""
    versions = union_satellite_versions(satellites, spec)
    history = _deduplicate_by_load_time(
        versions, [satellite.name for satellite in satellites], spec
    )
    return history, GroupOrder.plan(versions, [spec.hash_key], [spec.load_time])


def _deduplicate_by_load_time(
    versions: DataFrame, satellite_names: Sequence[str], spec: EntitySpec
) -> DataFrame:
    """Keep each satellite's version with the highest sequence number per entity and load time.

    Other versions with the same load time were never active.
    """
    latest_versions = to_aliased_columns(
        **{name: f"max({name})" for name in satellite_names}
    )
    return versions.groupBy(spec.hash_key, spec.load_time).agg(*latest_versions)


def _filter_state_changes(
    history: DataFrame, order: GroupOrder, state_expr: str
) -> DataFrame:
    return order.previous(history, state_expr, into="_before").filter(
        f"NOT _before <=> {state_expr}"
    )
