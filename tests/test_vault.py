"""Tests for log, satellite and hub loads: quarantining, idempotency and crash recovery."""

import pytest

from tests.support import list_partition_files, stopped_at
from tests.tables import SMALL_LOG, utc_timestamp, frame, sort_rows, values
from tidemark import Satellite
from tidemark.model import IntegrityError
from tidemark.operators import timelines
from tidemark.plans import vault
from tidemark.plans.quarantine import get_quarantine_table
from tidemark.sources.inputs import LOGIN_PAYLOAD
from tidemark.sources.schemas import LANDED_LINES, LOG, PAYLOAD

NEW_ROW = ("d.json", 1, utc_timestamp("02-01"), None, "login", "u6", None)
CORRECTED_ROW = ("c.json", 1, utc_timestamp("02-01"), None, "logoff", "u4", None)
OUTDATED_ROW = ("a.json", 3, utc_timestamp("01-16 09:00:00"), None, "other", "u2", None)
NULL_KEY_ROW = ("d.json", None, utc_timestamp("02-01"), None, "login", "u6", None)


def test_ingest_quarantines_malformed_lines_and_is_idempotent(spark, warehouse):
    # The second line is synthetic, deliberately truncated JSON.
    lines = [
        ("a", 1, None, '{"user_event": "login"}'),
        ("a", 2, None, '{"user_event": "log'),
    ]
    log = warehouse.batches("game_logs")
    for _ in range(2):
        vault.ingest_lines(log, frame(spark, LANDED_LINES, lines), "monday")
    assert values(log.rows()) == [("a", 1, None, None, "login", None, None)]
    assert values(get_quarantine_table(warehouse, log.name).rows()) == [
        (*lines[1], "malformed")
    ]


@pytest.mark.parametrize(
    ("table", "after_writing"),
    [("game_logs_changes", False), ("game_logs", False), ("game_logs", True)],
)
def test_interrupted_merge_is_atomic_and_completes_on_retry(
    spark, warehouse, table, after_writing
):
    unchanged_rows = [row for row in SMALL_LOG if row[0] != "c.json"]
    log = warehouse.batches("game_logs")
    log.append(frame(spark, LOG, unchanged_rows), "others")
    log.append(
        frame(spark, LOG, [row for row in SMALL_LOG if row not in unchanged_rows]),
        "superseded",
    )
    unaffected_files = list_partition_files(log, "others")
    merged_rows = sort_rows([*unchanged_rows, NEW_ROW, CORRECTED_ROW])
    delivery = frame(
        spark, LOG, [NEW_ROW, NEW_ROW, CORRECTED_ROW, OUTDATED_ROW, NULL_KEY_ROW]
    )

    with stopped_at(table, after_writing):
        vault.merge_delivery(log, delivery, PAYLOAD.names)
    assert values(log.rows()) == (
        merged_rows if after_writing else sort_rows(SMALL_LOG)
    )
    vault.merge_delivery(log, delivery, PAYLOAD.names)
    rerun_df = vault.merge_delivery(log, delivery, PAYLOAD.names)
    assert values(rerun_df) == [(*row, "kept") for row in merged_rows]
    assert list_partition_files(log, "others") == unaffected_files
    quarantine_df = get_quarantine_table(warehouse, "game_logs_merge").rows()
    assert values(quarantine_df, *LOG.names) == [NULL_KEY_ROW]


def test_corrected_row_rewrites_only_its_load_week_partition(spark, warehouse):
    log = warehouse.batches("game_logs")
    unchanged_row = ("c.json", 2, utc_timestamp("01-04"))
    existing_df = frame(
        spark, LOG, [SMALL_LOG[0], ("c.json", 1, utc_timestamp("01-03")), unchanged_row]
    )
    vault.adopt_log(log, existing_df, "week")
    unaffected_files = list_partition_files(log, "loaded_2022-01-10")
    vault.merge_delivery(log, frame(spark, LOG, [CORRECTED_ROW]), PAYLOAD.names)
    assert values(log.rows()) == values(
        frame(spark, LOG, [SMALL_LOG[0], CORRECTED_ROW, unchanged_row])
    )
    assert (
        unaffected_files
        and list_partition_files(log, "loaded_2022-01-10") == unaffected_files
    )


def test_hub_keeps_entities_deleted_from_source(spark, warehouse, small_log):
    hub = warehouse.batches("hub")
    vault.load_hub(hub, {"log": small_log})
    first_run_rows = values(hub.rows())
    vault.load_hub(hub, {"log": small_log.filter("log_file_name = 'a.json'")})
    assert values(hub.rows()) == first_run_rows
    vault.load_hub(hub, {"inbox": frame(spark, LOG, [CORRECTED_ROW])})
    updated_rows = values(
        hub.rows().filter("log_file_name = 'c.json'"), "first_load_ltz", "sources"
    )
    assert updated_rows == [(utc_timestamp("02-01"), ["inbox", "log"])]


def test_hub_load_detects_hash_key_collision(spark, warehouse):
    # These two strings are a published MD5 collision.
    colliding_rows = [
        ("TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",),
        ("TEXTCOLLBYfGiJUETHQ4hEcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",),
    ]
    with pytest.raises(IntegrityError, match="share a hash key"):
        vault.load_hub(
            warehouse.batches("hub"), {"log": frame(spark, LOG, colliding_rows)}
        )


def test_keyed_satellite_load_overwrites_and_ignores_input_order(
    spark, warehouse, small_log
):
    satellite = warehouse.batches("keyed")
    vault.load_keyed_satellite(satellite, small_log, PAYLOAD.names)
    first_run_rows = values(satellite.rows())
    vault.load_keyed_satellite(
        satellite, frame(spark, LOG, SMALL_LOG[::-1]), PAYLOAD.names
    )
    assert values(satellite.rows()) == first_run_rows and len(first_run_rows) == 6
    assert values(get_quarantine_table(warehouse, "keyed").rows(), "user_login") == [
        ("u5",)
    ]


def test_satellite_append_adds_each_version_exactly_once(warehouse, odd):
    satellite = warehouse.batches("sat_login")
    inbox = odd.read("log_inbox")
    satellite.replace(odd.read("sat_login"))
    base_files = list_partition_files(satellite, "base")
    with stopped_at(satellite.name):
        vault.append_new_versions(satellite, inbox, LOGIN_PAYLOAD)
    appended_count = vault.append_new_versions(satellite, inbox, LOGIN_PAYLOAD).count()
    assert vault.append_new_versions(satellite, inbox, LOGIN_PAYLOAD).isEmpty()
    assert (
        appended_count > 0
        and satellite.rows().count() == odd.read("sat_login").count() + appended_count
    )
    assert list_partition_files(satellite, "base") == base_files
    incomplete_df = inbox.filter("log_file_name IS NULL OR load_ltz IS NULL")
    assert values(
        get_quarantine_table(warehouse, satellite.name).rows(), *LOG.names
    ) == values(incomplete_df)


def test_compaction_preserves_timeline_and_is_idempotent(warehouse, odd):
    table = warehouse.batches("compact")
    vault.compact_satellite(table, odd.login())
    first_run_rows = values(table.rows())
    compacted = Satellite("login", table.rows(), LOGIN_PAYLOAD)
    timeline = values(timelines.merged_timeline([odd.login()]))
    assert values(timelines.merged_timeline([compacted])) == timeline

    vault.compact_satellite(table, compacted)
    assert values(table.rows()) == first_run_rows and len(first_run_rows) == len(
        timeline
    )
    null_timestamp_df = odd.read("sat_login").filter("load_ltz IS NULL")
    assert values(warehouse.batches("compact_undated").rows().drop("reason")) == values(
        null_timestamp_df
    )
