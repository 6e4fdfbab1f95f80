WITH snopit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM snopit_daily
)
SELECT dv_hashkey_hub_account, log_file_name, sequence_number, load_ltz, snapshotdate
FROM snopit QUALIFY dv_hashkey_hub_account = min(dv_hashkey_hub_account) OVER ()
