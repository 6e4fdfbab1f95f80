WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
fitting AS (SELECT * FROM log WHERE coalesce(length(log_file_name), 0) <= 100),
pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
),
snopit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM snopit_daily
),
both_tables AS (
    SELECT 'pit_daily' AS target_table, * FROM pit
    UNION ALL BY NAME
    SELECT 'snopit_daily' AS target_table, * FROM snopit
),
unsound AS (
    SELECT target_table, snapshotdate, count(*) AS attempt_count
    FROM snapshot_runs WHERE target_table IN ('pit_daily', 'snopit_daily')
    GROUP BY ALL HAVING list(run_status) != ['ok']
),
rebuilt AS (
    SELECT target_table, snapshotdate, log_file_name,
           row_number() OVER (PARTITION BY target_table, snapshotdate, log_file_name) AS ordinal
    FROM unsound JOIN fitting ON load_ltz::DATE <= snapshotdate
)
SELECT target_table, snapshotdate, attempt_count,
       (SELECT count(*) FROM both_tables b
        WHERE b.target_table = u.target_table AND b.snapshotdate = u.snapshotdate) AS rows_before,
       count(ordinal) AS rows_after, count(DISTINCT log_file_name) AS entity_count,
       max(ordinal) FILTER (target_table = 'snopit_daily') AS max_sequence
FROM unsound u LEFT JOIN rebuilt USING (target_table, snapshotdate)
GROUP BY target_table, snapshotdate, attempt_count
