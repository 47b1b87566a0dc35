-- The records with their device's first day and the new-visitor flag as it should be.
-- uses: log_records
SELECT
    *,
    first_value(if(is_new = '1', day, day - 1)) OVER (PARTITION BY mid ORDER BY msg_id) AS first_day,
    if(is_new = '1' AND day <> first_day, '0', is_new) AS repaired_is_new
FROM log_records
