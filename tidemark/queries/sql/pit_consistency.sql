WITH pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
),
log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
dates AS (SELECT DISTINCT snapshotdate AS day FROM pit WHERE snapshotdate IS NOT NULL),
pointers AS (
    SELECT DISTINCT snapshotdate AS day, log_file_name, date_trunc('second', load_ltz) AS load_ltz
    FROM pit WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL
),
entities AS (
    FROM (SELECT day, log_file_name, max(load_ltz) AS due
          FROM dates JOIN log ON load_ltz::DATE <= day WHERE log_file_name IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT day, log_file_name, max(load_ltz) AS held
               FROM pointers WHERE load_ltz::DATE <= day GROUP BY ALL) USING (day, log_file_name)
)
SELECT day AS snapshotdate,
       (SELECT count(*) FROM entities e WHERE e.day = d.day) AS expected_entities,
       (SELECT count(*) FROM entities e WHERE e.day = d.day AND held IS NULL) AS missing_entities,
       (SELECT count(*) FROM entities e WHERE e.day = d.day AND held < due) AS stale_entities,
       (SELECT count(*) FROM pointers p WHERE p.day = d.day AND load_ltz::DATE > p.day)
           AS future_pointers,
       (SELECT count(*) FROM pointers p ANTI JOIN log USING (log_file_name, load_ltz)
        WHERE p.day = d.day) AS dangling_pointers
FROM dates d
