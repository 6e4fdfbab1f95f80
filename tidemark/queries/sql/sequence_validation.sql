WITH snopit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM snopit_daily
),
ordinals AS (
    SELECT snapshotdate, dv_hashkey_hub_account, sequence_number, count(*) AS copies,
           min(load_ltz) AS earliest,
           lag(min(load_ltz) IGNORE NULLS) OVER (PARTITION BY snapshotdate, dv_hashkey_hub_account
                                                 ORDER BY sequence_number) AS preceding_time
    FROM snopit GROUP BY snapshotdate, dv_hashkey_hub_account, sequence_number
)
SELECT snapshotdate, dv_hashkey_hub_account, sum(copies)::BIGINT AS record_count,
       max(sequence_number) AS max_sequence,
       greatest(max_sequence, 0) - count(*) FILTER (sequence_number >= 1) AS missing_ordinals,
       record_count - count(*) AS repeated_ordinals,
       count(*) FILTER (earliest < preceding_time) AS order_breaks
FROM ordinals GROUP BY snapshotdate, dv_hashkey_hub_account
HAVING missing_ordinals > 0 OR repeated_ordinals > 0 OR order_breaks > 0
