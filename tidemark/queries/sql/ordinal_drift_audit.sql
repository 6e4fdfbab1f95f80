WITH snopit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM snopit_daily
),
log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
numbered_log AS (
    SELECT *, md5(log_file_name) AS dv_hashkey_hub_account,
           row_number() OVER (PARTITION BY log_file_name
                              ORDER BY load_ltz NULLS LAST, log_file_row_id NULLS FIRST,
                                       datetime_iso8601 NULLS FIRST, ip_address NULLS FIRST
           ) AS sequence_number
    FROM log
),
checked AS (
    SELECT s.snapshotdate, l.log_file_name IS NOT NULL AS resolved,
           l.log_file_row_id IS NOT DISTINCT FROM s.log_file_row_id
           AND l.load_ltz IS NOT DISTINCT FROM date_trunc('second', s.load_ltz) AS same
    FROM snopit s LEFT JOIN numbered_log l USING (dv_hashkey_hub_account, sequence_number)
)
SELECT snapshotdate, count(*) AS record_count,
       count(*) FILTER (resolved AND same) AS stable_rows,
       count(*) FILTER (resolved AND NOT same) AS drifted_rows,
       count(*) FILTER (NOT resolved) AS unresolved_rows
FROM checked GROUP BY snapshotdate
