WITH network AS (
    SELECT DISTINCT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                               timezone('UTC', load_ltz) AS load_ltz)
    FROM sat_network WHERE load_ltz IS NOT NULL
),
ever_active AS (
    SELECT * FROM network
    QUALIFY sequence_number = max(sequence_number) OVER (PARTITION BY dv_hashkey_hub_account, load_ltz)
)
SELECT dv_hashkey_hub_account, sequence_number, load_ltz AS valid_from,
       lead(load_ltz) OVER (PARTITION BY dv_hashkey_hub_account ORDER BY load_ltz) AS valid_to,
       valid_to IS NULL AS is_current, datetime_iso8601, ip_address
FROM ever_active
