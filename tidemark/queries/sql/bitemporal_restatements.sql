WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
dates AS (
    SELECT range::DATE AS day FROM range(DATE '2022-01-01', DATE '2022-07-01', INTERVAL 1 DAY)
    WHERE day = last_day(day)
)
SELECT day AS snapshotdate, log_file_name,
       max(datetime_iso8601) FILTER (load_ltz::DATE <= day) AS known_event_time,
       max(datetime_iso8601) AS actual_event_time, count(*) FILTER (load_ltz::DATE > day) AS late_rows
FROM dates JOIN log ON datetime_iso8601::DATE <= day
WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL
GROUP BY day, log_file_name HAVING known_event_time IS DISTINCT FROM actual_event_time
