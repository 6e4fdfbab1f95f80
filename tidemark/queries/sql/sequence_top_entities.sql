WITH snopit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM snopit_daily
)
SELECT dv_hashkey_hub_account, count(*) AS record_count,
       min(sequence_number) AS min_sequence, max(sequence_number) AS max_sequence
FROM snopit GROUP BY ALL
ORDER BY record_count DESC, dv_hashkey_hub_account NULLS LAST LIMIT 10
