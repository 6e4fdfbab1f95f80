WITH seen(day) AS (
    SELECT timezone('UTC', load_ltz)::DATE FROM game_logs
    UNION SELECT snapshotdate FROM pit_daily
    UNION SELECT snapshotdate FROM snopit_daily
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS as_of FROM seen)
SELECT count(*) AS total_dates, min(as_of) AS start_date, max(as_of) AS end_date,
       count(*) FILTER (day(as_of + 1) = 1) AS month_end_count,
       count(*) FILTER (isodow(as_of) = 7) AS week_end_count,
       count(*) FILTER (isodow(as_of) = 1) AS week_start_count
FROM days
