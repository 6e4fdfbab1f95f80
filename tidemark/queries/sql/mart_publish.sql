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
snopit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM snopit_daily
),
ordinal_mart AS (
    SELECT s.*
    FROM snopit s
    JOIN (SELECT md5(log_file_name) AS key, count(*) AS n FROM log GROUP BY key) l
      ON l.key = s.dv_hashkey_hub_account
    JOIN (SELECT md5(log_file_name) AS key, count(*) AS n FROM log_copy GROUP BY key) c
      ON c.key = s.dv_hashkey_hub_account
    WHERE s.sequence_number BETWEEN 1 AND least(l.n, c.n)
),
objects AS (
    SELECT 'mart_pit' AS object_name, snapshotdate, dv_hashkey_hub_account FROM mart
    UNION ALL SELECT 'mart_snopit', snapshotdate, dv_hashkey_hub_account FROM ordinal_mart
    UNION ALL SELECT 'logs_as_of', snapshotdate, dv_hashkey_hub_account FROM mart
    WHERE snapshotdate = DATE '2022-01-15'
)
SELECT object_name, snapshotdate, count(*) AS record_count,
       count(DISTINCT dv_hashkey_hub_account) AS entity_count
FROM objects GROUP BY ALL
