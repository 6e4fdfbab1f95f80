SELECT count(*) AS snopit_record_count, count(DISTINCT dv_hashkey_hub_account) AS snopit_entity_count,
       min(sequence_number) AS min_sequence, max(sequence_number) AS max_sequence,
       min(snapshotdate) AS snopit_snapshot_date, max(snapshotdate) AS snopit_latest_date
FROM snopit_daily
