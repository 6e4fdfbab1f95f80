WITH snopit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM snopit_daily
),
steps AS (
    SELECT dv_hashkey_hub_account, sequence_number AS gap_before,
           lead(sequence_number) OVER (PARTITION BY dv_hashkey_hub_account
                                       ORDER BY sequence_number) AS gap_after
    FROM (SELECT DISTINCT dv_hashkey_hub_account, sequence_number FROM snopit)
)
SELECT *, gap_after - gap_before AS gap_size FROM steps WHERE gap_size > 1
