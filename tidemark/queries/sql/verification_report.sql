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
calendar AS (
    SELECT range::DATE AS day FROM range(DATE '2022-01-01', DATE '2022-07-01', INTERVAL 1 DAY)
),
calendar_totals AS (
    SELECT count(*) AS total_dates, min(day) AS start_date, max(day) AS end_date,
           count(*) FILTER (day = last_day(day)) AS month_end_count,
           count(*) FILTER (dayofweek(day) = 0) AS week_end_count,
           count(*) FILTER (dayofweek(day) = 1) AS week_start_count
    FROM calendar
),
pit_totals AS (
    SELECT count(*) AS pit_record_count, count(DISTINCT dv_hashkey_hub_account) AS pit_entity_count,
           min(snapshotdate) AS pit_snapshot_date, max(snapshotdate) AS pit_latest_date
    FROM pit
),
snopit_totals AS (
    SELECT count(*) AS snopit_record_count, count(DISTINCT dv_hashkey_hub_account) AS snopit_entity_count,
           min(sequence_number) AS min_sequence, max(sequence_number) AS max_sequence,
           min(snapshotdate) AS snopit_snapshot_date, max(snapshotdate) AS snopit_latest_date
    FROM snopit
),
duplicates AS (SELECT 1 FROM pit GROUP BY dv_hashkey_hub_account, load_ltz HAVING count(*) > 1),
steps AS (
    SELECT dv_hashkey_hub_account, sequence_number AS gap_before,
           lead(sequence_number) OVER (PARTITION BY dv_hashkey_hub_account
                                       ORDER BY sequence_number) AS gap_after
    FROM (SELECT DISTINCT dv_hashkey_hub_account, sequence_number FROM snopit)
)
SELECT calendar_totals.*, (SELECT count(*) FROM log) AS source_count, pit_totals.*, snopit_totals.*,
       (SELECT count(*) FROM mart) AS pit_mart_count,
       (SELECT count(*) FROM ordinal_mart) AS snopit_mart_count,
       (SELECT count(*) FROM duplicates) AS duplicate_groups,
       (SELECT count(*) FROM steps WHERE gap_after > gap_before + 1) AS gap_count
FROM calendar_totals POSITIONAL JOIN pit_totals POSITIONAL JOIN snopit_totals
