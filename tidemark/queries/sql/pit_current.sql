WITH pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
)
SELECT * FROM pit QUALIFY snapshotdate = max(snapshotdate) OVER ()
