WITH pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
),
snopit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM snopit_daily
),
both_tables AS (
    SELECT 'pit_daily' AS target_table, * FROM pit
    UNION ALL BY NAME
    SELECT 'snopit_daily' AS target_table, * FROM snopit
),
calendar AS (
    SELECT range::DATE AS day FROM range(DATE '2022-01-01', DATE '2022-07-01', INTERVAL 1 DAY)
),
days AS (
    SELECT *, sum(covered::INT) OVER (PARTITION BY target_table ORDER BY day) AS covered_so_far
    FROM (SELECT *, EXISTS (SELECT 1 FROM both_tables b
                            WHERE b.target_table = c.target_table AND snapshotdate = day) AS covered
          FROM (SELECT unnest(['pit_daily', 'snopit_daily']) AS target_table, day FROM calendar) c)
)
SELECT target_table, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days,
       count(*) FILTER (dayofweek(day) = 0) AS missing_week_ends,
       count(*) FILTER (day = last_day(day)) AS missing_month_ends
FROM days WHERE NOT covered GROUP BY target_table, covered_so_far
