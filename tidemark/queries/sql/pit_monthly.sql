WITH pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
),
dates AS (
    SELECT range::DATE AS day FROM range(DATE '2022-01-01', DATE '2022-07-01', INTERVAL 1 DAY)
    WHERE day = last_day(day)
)
SELECT * FROM pit WHERE snapshotdate IN (SELECT day FROM dates)
