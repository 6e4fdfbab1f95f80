WITH snopit AS (
    SELECT * REPLACE (lower(hex(dv_hashkey_hub_account)) AS dv_hashkey_hub_account,
                      timezone('UTC', load_ltz) AS load_ltz)
    FROM snopit_daily
)
SELECT snapshotdate, dv_hashkey_hub_account,
       row_number() OVER (PARTITION BY snapshotdate, dv_hashkey_hub_account
                          ORDER BY load_ltz NULLS LAST, log_file_row_id NULLS FIRST,
                                   snopit.sequence_number, log_file_name NULLS FIRST) AS sequence_number,
       snopit.sequence_number AS old_sequence_number, log_file_name, log_file_row_id, load_ltz
FROM snopit
