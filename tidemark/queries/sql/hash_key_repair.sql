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
SELECT target_table, snapshotdate, log_file_name, dv_hashkey_hub_account AS old_hashkey,
       md5(log_file_name) AS new_hashkey, count(*) AS record_count
FROM both_tables WHERE dv_hashkey_hub_account IS DISTINCT FROM md5(log_file_name) GROUP BY ALL
