WITH pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
),
held AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshotdate)
              - row_number() OVER (PARTITION BY log_file_name, log_file_row_id, load_ltz
                                   ORDER BY snapshotdate) AS run
    FROM (SELECT DISTINCT snapshotdate, log_file_name, log_file_row_id, load_ltz FROM pit)
    WHERE snapshotdate IS NOT NULL
)
SELECT log_file_name, log_file_row_id, load_ltz, min(snapshotdate) AS first_snapshotdate,
       max(snapshotdate) AS last_snapshotdate, count(*) AS snapshot_count
FROM held GROUP BY log_file_name, log_file_row_id, load_ltz, run
