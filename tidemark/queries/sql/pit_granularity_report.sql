WITH network AS (
    SELECT DISTINCT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                               timezone('UTC', load_ltz) AS load_ltz)
    FROM sat_network WHERE load_ltz IS NOT NULL
),
dates AS (
    SELECT range::DATE AS day FROM range(DATE '2022-01-01', DATE '2022-07-01', INTERVAL 1 DAY)
),
active_network AS (
    SELECT * FROM dates JOIN network ON load_ltz::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, dv_hashkey_hub_account
                               ORDER BY load_ltz DESC, sequence_number DESC) = 1
),
grains AS (
    SELECT 'daily' AS grain, day FROM dates
    UNION ALL SELECT 'weekly', day FROM dates WHERE dayofweek(day) = 0
    UNION ALL SELECT 'monthly', day FROM dates WHERE day = last_day(day)
)
SELECT grain, count(DISTINCT day) AS date_count, count(sequence_number) AS pointer_rows,
       count(DISTINCT dv_hashkey_hub_account || ':' || sequence_number) AS visible_versions,
       (SELECT count(*) FROM network WHERE load_ltz::DATE <= DATE '2022-06-30') - visible_versions
           AS hidden_versions
FROM grains LEFT JOIN active_network USING (day) GROUP BY grain
