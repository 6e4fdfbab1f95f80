WITH log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
),
snopit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM snopit_daily
),
p AS (SELECT snapshotdate, dv_hashkey_hub_account, log_file_name, log_file_row_id, load_ltz FROM pit),
s AS (SELECT snapshotdate, dv_hashkey_hub_account, log_file_name, log_file_row_id, load_ltz FROM snopit)
SELECT day AS snapshotdate,
       (SELECT count(*) FROM log WHERE load_ltz::DATE <= day) AS source_count,
       (SELECT count(*) FROM p WHERE snapshotdate = day) AS pit_count,
       (SELECT count(*) FROM s WHERE snapshotdate = day) AS snopit_count,
       (SELECT count(*) FROM (FROM p EXCEPT ALL FROM s) WHERE snapshotdate = day) AS only_in_pit,
       (SELECT count(*) FROM (FROM s EXCEPT ALL FROM p) WHERE snapshotdate = day) AS only_in_snopit
FROM (SELECT snapshotdate AS day FROM p UNION SELECT snapshotdate FROM s) WHERE day IS NOT NULL
