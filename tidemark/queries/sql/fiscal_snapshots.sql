WITH pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
)
SELECT fiscal_year, fiscal_quarter, fiscal_period, snapshotdate, dv_hashkey_hub_account,
       log_file_name, log_file_row_id, load_ltz
FROM pit JOIN fiscal_periods ON snapshotdate = period_end
