WITH login AS (
    SELECT DISTINCT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                               timezone('UTC', load_ltz) AS load_ltz)
    FROM sat_login WHERE load_ltz IS NOT NULL
),
dates AS (
    SELECT range::DATE AS day FROM range(DATE '2021-12-31', DATE '2022-07-01', INTERVAL 1 DAY)
),
active_login AS (
    SELECT * FROM dates JOIN login ON load_ltz::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, dv_hashkey_hub_account
                               ORDER BY load_ltz DESC, sequence_number DESC) = 1
),
presence AS (
    SELECT day + shift AS as_of, dv_hashkey_hub_account, user_event,
           bool_or(shift = 0) AS today, bool_or(shift = 1) AS yesterday
    FROM (SELECT *, unnest([0, 1]) AS shift FROM active_login) GROUP BY ALL
)
SELECT as_of, user_event, count(*) FILTER (today) AS entity_count,
       count(*) FILTER (today AND NOT yesterday) AS entered_count,
       count(*) FILTER (yesterday AND NOT today) AS left_count
FROM presence WHERE as_of BETWEEN DATE '2022-01-01' AND DATE '2022-06-30' GROUP BY ALL
