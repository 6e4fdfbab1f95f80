WITH log AS (
    SELECT log_file_name, date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz
    FROM (FROM game_logs UNION ALL BY NAME FROM log_inbox)
),
log_copy AS (
    SELECT log_file_name, date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz
    FROM (FROM game_logs_copy UNION ALL BY NAME FROM log_inbox)
),
loaded AS (
    SELECT DATE '2022-07-31' AS snapshotdate, md5(log_file_name) AS key, log_file_name, load_ltz,
           row_number() OVER (PARTITION BY log_file_name) AS sequence_number
    FROM log WHERE coalesce(length(log_file_name), 0) <= 100
),
pit AS (
    SELECT snapshotdate, lower(hex(dv_hashkey_hub_account)) AS key, log_file_name,
           date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz
    FROM pit_daily
    UNION ALL SELECT snapshotdate, key, log_file_name, load_ltz FROM loaded
),
snopit AS (
    SELECT snapshotdate, lower(hex(dv_hashkey_hub_account)) AS key, sequence_number FROM snopit_daily
    UNION ALL SELECT snapshotdate, key, sequence_number FROM loaded
),
daily AS (
    SELECT 'pit' AS family, snapshotdate, key FROM pit
    UNION ALL SELECT 'snopit', snapshotdate, key FROM snopit
),
mart AS (
    SELECT snapshotdate, key
    FROM pit JOIN log USING (log_file_name, load_ltz) JOIN log_copy USING (log_file_name, load_ltz)
),
ordinal_mart AS (
    SELECT snapshotdate, key
    FROM snopit
    JOIN (SELECT md5(log_file_name) AS key, count(*) AS n FROM log GROUP BY key) l USING (key)
    JOIN (SELECT md5(log_file_name) AS key, count(*) AS n FROM log_copy GROUP BY key) c USING (key)
    WHERE sequence_number BETWEEN 1 AND least(l.n, c.n)
),
objects AS (
    SELECT family || '_daily' AS object_name, snapshotdate, key FROM daily
    UNION ALL SELECT family || '_weekly', snapshotdate, key FROM daily
    WHERE year(snapshotdate) = 2022 AND dayofweek(snapshotdate) = 0
    UNION ALL SELECT 'pit_monthly', snapshotdate, key FROM pit
    WHERE year(snapshotdate) = 2022 AND snapshotdate = last_day(snapshotdate)
    UNION ALL SELECT family || '_current', snapshotdate, key FROM daily
    QUALIFY snapshotdate = max(snapshotdate) OVER (PARTITION BY family)
    UNION ALL SELECT 'mart_pit', * FROM mart
    UNION ALL SELECT 'logs_as_of', * FROM mart WHERE snapshotdate = DATE '2022-07-31'
    UNION ALL SELECT 'mart_snopit', * FROM ordinal_mart
)
SELECT object_name, snapshotdate, count(*) AS record_count, count(DISTINCT key) AS entity_count
FROM objects GROUP BY ALL
