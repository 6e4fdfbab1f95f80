WITH snopit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM snopit_daily
)
SELECT * FROM snopit QUALIFY snapshotdate = max(snapshotdate) OVER ()
