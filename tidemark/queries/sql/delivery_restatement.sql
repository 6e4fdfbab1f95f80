WITH log AS (
    SELECT log_file_name AS name, log_file_row_id AS id, timezone('UTC', load_ltz) AS loaded
    FROM game_logs
),
candidates AS (
    SELECT log_file_name AS name, log_file_row_id AS id, max(timezone('UTC', load_ltz)) AS loaded
    FROM log_inbox
    WHERE log_file_name IS NOT NULL AND log_file_row_id IS NOT NULL AND load_ltz IS NOT NULL
    GROUP BY ALL
),
accepted AS (
    SELECT name, id, date_trunc('second', loaded) AS loaded
    FROM candidates c ANTI JOIN log l ON l.name = c.name AND l.id = c.id AND l.loaded >= c.loaded
),
merged AS (FROM accepted UNION ALL FROM log ANTI JOIN accepted USING (name, id)),
pointers AS (
    SELECT target_table, snapshotdate, log_file_name AS name, log_file_row_id AS id,
           date_trunc('second', timezone('UTC', load_ltz)) AS loaded
    FROM (SELECT 'pit_daily' AS target_table, * FROM pit_daily
          UNION ALL BY NAME SELECT 'snopit_daily' AS target_table, * FROM snopit_daily)
    WHERE snapshotdate IS NOT NULL
),
stored AS (SELECT target_table, snapshotdate, count(*) AS rows_before FROM pointers GROUP BY ALL),
disagreements AS (
    (SELECT target_table, snapshotdate, accepted.*
     FROM stored JOIN accepted ON loaded::DATE <= snapshotdate AND length(name) <= 100
     EXCEPT FROM pointers)
    UNION ALL
    SELECT p.* FROM pointers p
    JOIN accepted a ON a.name = p.name AND a.id = p.id AND a.loaded IS DISTINCT FROM p.loaded
),
outdated AS (FROM stored SEMI JOIN disagreements USING (target_table, snapshotdate)),
files AS (
    SELECT target_table, snapshotdate, name, count(*) AS n
    FROM outdated JOIN merged ON loaded::DATE <= snapshotdate AND coalesce(length(name), 0) <= 100
    GROUP BY ALL
),
refreshes AS (
    SELECT target_table, snapshotdate, count(*) AS earlier FROM snapshot_runs
    WHERE run_status = 'ok' GROUP BY ALL
)
SELECT target_table, snapshotdate, rows_before, coalesce(sum(n), 0)::BIGINT AS rows_after,
       count(name) AS entity_count, max(n) FILTER (target_table = 'snopit_daily') AS max_sequence,
       coalesce(max(earlier), 0) + 1 AS refresh_count
FROM outdated
LEFT JOIN files USING (target_table, snapshotdate)
LEFT JOIN refreshes USING (target_table, snapshotdate)
GROUP BY ALL
