WITH log AS (SELECT * REPLACE (timezone('UTC', load_ltz) AS load_ltz) FROM game_logs),
inbox AS (SELECT * REPLACE (timezone('UTC', load_ltz) AS load_ltz) FROM log_inbox),
candidates AS (
    SELECT * FROM inbox
    WHERE log_file_name IS NOT NULL AND log_file_row_id IS NOT NULL AND load_ltz IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY log_file_name, log_file_row_id
        ORDER BY load_ltz DESC, datetime_iso8601 DESC NULLS LAST, user_event DESC NULLS LAST,
                 user_login DESC NULLS LAST, ip_address DESC NULLS LAST) = 1
),
winners AS (
    SELECT c.*, if(count(l.log_file_name) = 0, 'inserted', 'updated') AS merge_action
    FROM candidates c
    LEFT JOIN log l ON l.log_file_name = c.log_file_name AND l.log_file_row_id = c.log_file_row_id
    GROUP BY ALL HAVING count(*) FILTER (l.load_ltz >= c.load_ltz) = 0
)
SELECT * FROM winners
UNION ALL
SELECT *, 'kept' FROM log ANTI JOIN winners USING (log_file_name, log_file_row_id)
