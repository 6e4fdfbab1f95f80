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
)
SELECT target_table, snapshotdate,
       CASE WHEN snapshotdate IS NULL THEN 'undated'
            WHEN DATE '2022-06-30' - snapshotdate < 30 THEN 'daily'
            WHEN DATE '2022-06-30' - snapshotdate < 120 AND dayofweek(snapshotdate) = 0 THEN 'weekly'
            WHEN snapshotdate = last_day(snapshotdate) THEN 'monthly'
            ELSE 'expired' END AS tier,
       count(*) AS rows_before, if(tier = 'expired', 0, count(*)) AS rows_after
FROM both_tables GROUP BY target_table, snapshotdate
