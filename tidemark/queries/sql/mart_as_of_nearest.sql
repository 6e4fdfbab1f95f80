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
)
SELECT DATE '2022-06-28' AS as_of, * EXCLUDE (load_ltz)
FROM mart
WHERE snapshotdate = (
    SELECT max(snapshotdate) FROM snapshot_runs
    WHERE target_table = 'pit_daily' AND run_status = 'ok' AND snapshotdate <= DATE '2022-06-28'
      AND snapshotdate IN (SELECT snapshotdate FROM pit)
)
