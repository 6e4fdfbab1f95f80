WITH pit AS (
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
held AS (
    SELECT target_table, snapshotdate, count(*) AS records,
           count(DISTINCT dv_hashkey_hub_account) AS entities
    FROM both_tables GROUP BY ALL
),
tried AS (
    SELECT target_table, snapshotdate, count(*) AS attempts, count(*) FILTER (run_status = 'ok') AS oks,
           timezone('UTC', max(finished_at) FILTER (run_status = 'ok')) AS refreshed_at
    FROM snapshot_runs WHERE target_table IN ('pit_daily', 'snopit_daily')
    GROUP BY target_table, snapshotdate
)
SELECT target_table, snapshotdate, coalesce(records, 0) AS record_count,
       coalesce(entities, 0) AS entity_count, coalesce(attempts, 0) AS attempt_count,
       coalesce(oks, 0) AS ok_count, refreshed_at,
       coalesce(refreshed_at = max(refreshed_at) OVER (PARTITION BY target_table), false)
           AS is_last_refresh
FROM held FULL JOIN tried USING (target_table, snapshotdate)
WHERE snapshotdate IS NOT NULL
