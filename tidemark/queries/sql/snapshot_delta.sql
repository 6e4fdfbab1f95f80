WITH pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
),
steps AS (
    SELECT snapshotdate, lag(snapshotdate) OVER (ORDER BY snapshotdate) AS previous_date
    FROM (SELECT DISTINCT snapshotdate FROM pit WHERE snapshotdate IS NOT NULL)
    QUALIFY previous_date IS NOT NULL
),
later AS (
    SELECT steps.*, log_file_name, log_file_row_id, load_ltz
    FROM steps JOIN pit ON pit.snapshotdate = steps.snapshotdate
),
earlier AS (
    SELECT steps.*, log_file_name, log_file_row_id, load_ltz
    FROM steps JOIN pit ON pit.snapshotdate = steps.previous_date
)
SELECT *, 'added' AS pointer_change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
