WITH login AS (
    SELECT DISTINCT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                               timezone('UTC', load_ltz) AS load_ltz)
    FROM sat_login WHERE load_ltz IS NOT NULL
),
dates AS (SELECT period_end AS day FROM fiscal_periods),
active_login AS (
    SELECT * FROM dates JOIN login ON load_ltz::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, dv_hashkey_hub_account
                               ORDER BY load_ltz DESC, sequence_number DESC) = 1
),
first_loads AS (SELECT min(load_ltz)::DATE AS day FROM login GROUP BY dv_hashkey_hub_account)
SELECT period_end, fiscal_year, fiscal_quarter, fiscal_period,
       (SELECT count(*) FROM login
        WHERE load_ltz::DATE BETWEEN period_start AND period_end) AS version_count,
       (SELECT count(DISTINCT dv_hashkey_hub_account) FROM login
        WHERE load_ltz::DATE BETWEEN period_start AND period_end) AS loaded_entities,
       (SELECT count(*) FROM first_loads WHERE day BETWEEN period_start AND period_end) AS new_entities,
       (SELECT count(*) FROM active_login WHERE day = period_end) AS closing_entities,
       (SELECT count(DISTINCT user_login) FROM active_login WHERE day = period_end) AS closing_logins
FROM fiscal_periods
