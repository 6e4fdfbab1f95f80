WITH seen(day) AS (
    SELECT timezone('UTC', load_ltz)::DATE FROM game_logs
    UNION SELECT snapshotdate FROM pit_daily
    UNION SELECT snapshotdate FROM snopit_daily
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS as_of FROM seen)
SELECT as_of, strftime(as_of, '%Y')::SMALLINT AS year, strftime(as_of, '%m')::SMALLINT AS month,
       strftime(as_of, '%b') AS month_name, strftime(as_of, '%d')::SMALLINT AS day_of_month,
       strftime(as_of, '%w') AS day_of_week, strftime(as_of, '%a') AS day_name,
       strftime(as_of, '%V')::SMALLINT AS week_of_year, strftime(as_of, '%j')::SMALLINT AS day_of_year,
       (day(as_of + 1) = 1)::SMALLINT AS month_lastday, (isodow(as_of) = 7)::SMALLINT AS week_lastday,
       (isodow(as_of) = 1)::SMALLINT AS week_firstday
FROM days
