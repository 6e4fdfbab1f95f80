WITH pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
),
log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
log_copy AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs_copy
),
mart AS (
    SELECT p.snapshotdate, p.dv_hashkey_hub_account, p.log_file_name, l.load_ltz, l.log_file_row_id,
           l.datetime_iso8601, l.ip_address, c.user_event, c.user_login
    FROM pit p
    JOIN log l ON l.log_file_name = p.log_file_name AND l.load_ltz = date_trunc('second', p.load_ltz)
    JOIN log_copy c ON c.log_file_name = l.log_file_name AND c.load_ltz = l.load_ltz
),
requests AS (SELECT *, timezone('UTC', as_of_ltz)::DATE AS as_of FROM as_of_requests)
SELECT request_id, as_of,
       EXISTS (SELECT 1 FROM pit WHERE pit.snapshotdate = as_of) AS has_snapshot,
       count(m.load_ltz) AS record_count, count(DISTINCT m.user_login) AS login_count,
       max(m.load_ltz) AS last_load_ltz
FROM requests r LEFT JOIN mart m ON m.log_file_name = r.log_file_name AND m.snapshotdate = r.as_of
GROUP BY request_id, as_of
