WITH RECURSIVE logins AS (
    SELECT DISTINCT log_file_name AS file, nullif(user_login, '') AS login
    FROM game_logs
    WHERE log_file_name IS NOT NULL AND timezone('UTC', load_ltz)::DATE <= DATE '2022-06-30'
),
links AS (SELECT DISTINCT a.file, b.file AS other FROM logins a JOIN logins b USING (login)),
reached(origin, file) AS (
    -- A group's lowest file has no lower neighbour, so only such files need to be followed.
    SELECT DISTINCT file, file FROM logins WHERE file NOT IN (SELECT file FROM links WHERE other < file)
    UNION
    SELECT origin, other FROM reached JOIN links USING (file)
)
SELECT file AS log_file_name, min(origin) AS group_file_name,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY file
