WITH pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
),
inbox AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM log_inbox
),
missing AS (
    SELECT snapshotdate, log_file_name, log_file_row_id, load_ltz
    FROM (SELECT DISTINCT snapshotdate FROM pit) JOIN inbox ON load_ltz::DATE <= snapshotdate
    WHERE log_file_name IS NOT NULL
    EXCEPT
    SELECT snapshotdate, log_file_name, log_file_row_id, date_trunc('second', load_ltz) FROM pit
)
SELECT snapshotdate, count(*) AS missing_lines, count(DISTINCT log_file_name) AS entity_count
FROM missing GROUP BY snapshotdate
