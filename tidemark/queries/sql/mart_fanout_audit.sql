WITH pit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM pit_daily
),
log AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs
),
log_copy AS (
    SELECT * REPLACE (date_trunc('second', timezone('UTC', load_ltz)) AS load_ltz) FROM game_logs_copy
),
pointers AS (
    SELECT log_file_name, date_trunc('second', load_ltz) AS load_ltz, count(*) AS pointer_rows
    FROM pit WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL GROUP BY ALL
),
matched AS (
    SELECT *,
           (SELECT count(*) FROM log l
            WHERE l.log_file_name = p.log_file_name AND l.load_ltz = p.load_ltz) AS log_rows,
           (SELECT count(*) FROM log_copy c
            WHERE c.log_file_name = p.log_file_name AND c.load_ltz = p.load_ltz) AS copy_rows
    FROM pointers p
)
SELECT *, pointer_rows * log_rows * copy_rows AS mart_rows,
       if(mart_rows = 0, 'lost', 'multiplied') AS effect
FROM matched WHERE mart_rows != pointer_rows
