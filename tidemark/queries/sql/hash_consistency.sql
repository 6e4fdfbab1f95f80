WITH keyed(source, name, key) AS (
    SELECT 'pit_daily', log_file_name, dv_hashkey_hub_account FROM pit_daily
    UNION ALL SELECT 'snopit_daily', log_file_name, dv_hashkey_hub_account FROM snopit_daily
    UNION ALL SELECT 'sat_network', log_file_name, dv_hashkey_hub_account FROM sat_network
    UNION ALL SELECT 'sat_login', log_file_name, dv_hashkey_hub_account FROM sat_login
),
scoped AS (SELECT unnest([source, 'all']) AS scope, name, key FROM keyed)
SELECT checked_table,
       (SELECT count(*) FROM scoped WHERE scope = checked_table) AS record_count,
       (SELECT count(*) FROM scoped
        WHERE scope = checked_table AND key IS DISTINCT FROM unhex(md5(name))) AS wrong_hash_rows,
       (SELECT count(*) FROM (SELECT scope FROM scoped WHERE name IS NOT NULL
                              GROUP BY scope, name HAVING count(DISTINCT key) > 1)
        WHERE scope = checked_table) AS names_with_several_hashes,
       (SELECT count(*) FROM (SELECT scope FROM scoped WHERE key IS NOT NULL
                              GROUP BY scope, key HAVING count(DISTINCT name) > 1)
        WHERE scope = checked_table) AS hashes_with_several_names
FROM (SELECT unnest(['pit_daily', 'snopit_daily', 'sat_network', 'sat_login', 'all']) AS checked_table)
