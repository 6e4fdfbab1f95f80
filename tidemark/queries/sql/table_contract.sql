WITH limits(place, column_name, max_size) AS (
    VALUES (1, 'dv_hashkey_hub_account', 20), (2, 'sequence_number', NULL), (3, 'log_file_name', 100),
           (4, 'log_file_row_id', NULL), (5, 'load_ltz', NULL), (6, 'datetime_iso8601', NULL),
           (7, 'user_event', 25), (8, 'user_login', 100), (9, 'ip_address', 100),
           (10, 'snapshotdate', NULL)
),
declared AS (
    SELECT *, (row_number() OVER (PARTITION BY checked_table ORDER BY place))::INT AS column_position
    FROM (SELECT *, unnest(['game_logs', 'pit_daily', 'snopit_daily']) AS checked_table FROM limits)
    WHERE column_name != 'sequence_number' OR checked_table = 'snopit_daily'
),
sizes AS (
    SELECT checked_table, true AS is_row,
           octet_length(dv_hashkey_hub_account) AS dv_hashkey_hub_account,
           length(COLUMNS(* EXCLUDE (checked_table, dv_hashkey_hub_account))::VARCHAR)
    FROM (SELECT 'game_logs' AS checked_table, * FROM game_logs
          UNION ALL BY NAME SELECT 'pit_daily' AS checked_table, * FROM pit_daily
          UNION ALL BY NAME SELECT 'snopit_daily' AS checked_table, * FROM snopit_daily)
),
cells AS (
    FROM sizes
    UNPIVOT INCLUDE NULLS (size FOR column_name IN (COLUMNS(* EXCLUDE (checked_table, is_row))))
)
SELECT checked_table, column_name, column_position,
       checked_table != 'game_logs' OR column_name NOT IN ('dv_hashkey_hub_account', 'snapshotdate')
           AS is_present,
       count(*) FILTER (is_row AND size IS NULL) AS null_count,
       count(*) FILTER (size > max_size OR column_name = 'sequence_number' AND is_row AND size IS NULL)
           AS violation_count,
       (max(size) FILTER (max_size IS NOT NULL))::INT AS max_length
FROM declared LEFT JOIN cells USING (checked_table, column_name)
GROUP BY checked_table, column_name, column_position
