WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
log_copy AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs_copy
),
fitting AS (SELECT * FROM log WHERE coalesce(length(log_file_name), 0) <= 100),
pit AS (
    SELECT md5(log_file_name) AS dv_hashkey_hub_account, *, DATE '2022-06-30' AS snapshotdate FROM fitting
),
snopit AS (SELECT *, row_number() OVER (PARTITION BY log_file_name) AS sequence_number FROM pit),
mart AS (
    SELECT p.snapshotdate, p.dv_hashkey_hub_account, p.log_file_name, l.load_ltz, l.log_file_row_id,
           l.datetime_iso8601, l.ip_address, c.user_event, c.user_login
    FROM pit p
    JOIN log l ON l.log_file_name = p.log_file_name AND l.load_ltz = date_trunc('second', p.load_ltz)
    JOIN log_copy c ON c.log_file_name = l.log_file_name AND c.load_ltz = l.load_ltz
),
ordinal_mart AS (
    SELECT s.*
    FROM snopit s
    JOIN (SELECT md5(log_file_name) AS key, count(*) AS n FROM log GROUP BY key) l
      ON l.key = s.dv_hashkey_hub_account
    JOIN (SELECT md5(log_file_name) AS key, count(*) AS n FROM log_copy GROUP BY key) c
      ON c.key = s.dv_hashkey_hub_account
    WHERE s.sequence_number BETWEEN 1 AND least(l.n, c.n)
)
SELECT 'as_of_date' AS object_name, 181::BIGINT AS record_count, 0::BIGINT AS entity_count
UNION ALL SELECT unnest(['pit_weekly', 'snopit_weekly']), 0, 0
UNION ALL SELECT unnest(['pit_daily', 'pit_monthly', 'pit_current', 'snopit_daily', 'snopit_current']),
                 count(*), count(DISTINCT dv_hashkey_hub_account) FROM pit
UNION ALL SELECT 'mart_pit', count(*), count(DISTINCT dv_hashkey_hub_account) FROM mart
UNION ALL SELECT 'mart_snopit', count(*), count(DISTINCT dv_hashkey_hub_account) FROM ordinal_mart
