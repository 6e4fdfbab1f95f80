WITH log AS (SELECT * REPLACE (timezone('UTC', load_ltz) AS load_ltz) FROM game_logs)
SELECT date_trunc('hour', load_ltz) AS load_hour, count(*) AS record_count,
       count(*) FILTER (log_file_name IS NULL OR log_file_row_id IS NULL) AS keyless_rows,
       count(*) FILTER (length(user_event) > 25 OR length(log_file_name) > 100
                        OR length(user_login) > 100 OR length(ip_address) > 100) AS overlong_rows,
       count(*) FILTER (load_ltz > datetime_iso8601 + INTERVAL 1 HOUR) AS late_rows
FROM log WHERE load_ltz IS NOT NULL GROUP BY load_hour
