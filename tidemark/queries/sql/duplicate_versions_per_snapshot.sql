WITH pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
)
SELECT snapshotdate, dv_hashkey_hub_account, load_ltz, count(*) AS record_count,
       count(DISTINCT [log_file_row_id]) AS line_count,
       CASE WHEN line_count = 1 THEN 'repeated' WHEN line_count = record_count THEN 'tied'
            ELSE 'both' END AS cause
FROM pit GROUP BY snapshotdate, dv_hashkey_hub_account, load_ltz HAVING record_count > 1
