SELECT count(*) AS pit_record_count, count(DISTINCT dv_hashkey_hub_account) AS pit_entity_count,
       min(snapshotdate) AS pit_snapshot_date, max(snapshotdate) AS pit_latest_date
FROM pit_daily
