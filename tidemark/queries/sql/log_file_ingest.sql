WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
                   THEN raw_line END AS object
    FROM log_lines
),
members AS (
    SELECT *, object ->> 'datetime_iso8601' AS time_text, object ->> 'user_event' AS event,
           object ->> 'user_login' AS login, object ->> 'ip_address' AS address,
           CASE WHEN regexp_full_match(
                    time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?')
                THEN try_cast(left(time_text, 26) AS TIMESTAMP) END AS event_time
    FROM objects
),
judged AS (
    SELECT *, CASE WHEN object IS NULL THEN 'malformed'
                   WHEN time_text IS NOT NULL AND event_time IS NULL THEN 'bad_time'
                   WHEN length(event) > 25 OR length(log_file_name) > 100 OR length(login) > 100
                        OR length(address) > 100 THEN 'too_long'
                   ELSE 'loaded' END AS line_status
    FROM members
)
SELECT log_file_name, log_file_row_id, timezone('UTC', load_ltz) AS load_ltz,
       if(line_status = 'loaded', event_time, NULL) AS datetime_iso8601,
       if(line_status = 'loaded', event, NULL) AS user_event,
       if(line_status = 'loaded', login, NULL) AS user_login,
       if(line_status = 'loaded', address, NULL) AS ip_address,
       line_status
FROM judged
