WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
log_copy AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs_copy
),
contents AS (
    SELECT *, json_array(load_ltz, datetime_iso8601, user_event, user_login, ip_address)::VARCHAR AS text
    FROM (SELECT 'log' AS side, * FROM log UNION ALL SELECT 'copy', * FROM log_copy)
),
lines AS (
    SELECT log_file_name, log_file_row_id, list(text) FILTER (side = 'log') AS in_log,
           list(text) FILTER (side = 'copy') AS in_copy
    FROM contents GROUP BY ALL
)
SELECT log_file_name, log_file_row_id, coalesce(len(in_log), 0) AS log_rows,
       coalesce(len(in_copy), 0) AS copy_rows,
       CASE WHEN in_copy IS NULL THEN 'only_in_log'
            WHEN in_log IS NULL THEN 'only_in_copy'
            WHEN list_sort(list_distinct(in_log)) != list_sort(list_distinct(in_copy)) THEN 'content'
            WHEN list_sort(in_log) != list_sort(in_copy) THEN 'repeats' END AS mismatch
FROM lines WHERE mismatch IS NOT NULL
