WITH sightings AS (
    SELECT 1 AS source, log_file_name, load_ltz FROM game_logs
    UNION ALL SELECT 2, log_file_name, load_ltz FROM game_logs_copy
    UNION ALL SELECT 3, log_file_name, load_ltz FROM sat_network
    UNION ALL SELECT 4, log_file_name, load_ltz FROM sat_login
)
SELECT md5(log_file_name) AS dv_hashkey_hub_account, log_file_name,
       date_trunc('second', timezone('UTC', min(load_ltz))) AS first_load_ltz,
       date_trunc('second', timezone('UTC', max(load_ltz))) AS last_load_ltz,
       count(DISTINCT source) AS source_count
FROM sightings WHERE log_file_name IS NOT NULL GROUP BY log_file_name
