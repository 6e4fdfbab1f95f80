WITH pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
),
dates AS (
    SELECT range::DATE AS day FROM range(DATE '2022-01-01', DATE '2022-07-01', INTERVAL 1 DAY)
    WHERE day = last_day(day)
)
SELECT (year(day) - (month(day) < 4)::INT)::INT AS fiscal_year,
       ((month(day) + 8) % 12 // 3 + 1)::INT AS fiscal_quarter,
       ((month(day) + 8) % 12 + 1)::INT AS fiscal_period,
       snapshotdate, dv_hashkey_hub_account, log_file_name, log_file_row_id, load_ltz
FROM pit JOIN dates ON snapshotdate = day
