-- uses: changes, birthdays
WITH firsts AS (
    SELECT *, if(source_table = 'user_info', id, new ->> 'uid') AS uid
    FROM changes
    WHERE op <> 'd'
    QUALIFY row_number() OVER (PARTITION BY source_table, uid, ts_ms ORDER BY msg_id) = 1
)
SELECT
    account.uid,
    account.ts_ms,
    extra.ts_ms AS sup_ts_ms,
    account.new ->> 'name' AS uname,
    account.new ->> 'gender' AS gender,
    account.new ->> 'user_level' AS user_level,
    account.new ->> 'login_name' AS login_name,
    account.new ->> 'phone_num' AS phone_num,
    account.new ->> 'email' AS email,
    birthday,
    (year(born) // 10 * 10)::INT AS decade,
    extra.new ->> 'height' AS height,
    extra.new ->> 'unit_height' AS unit_height,
    extra.new ->> 'weight' AS weight,
    extra.new ->> 'unit_weight' AS unit_weight
FROM firsts account
JOIN birthdays USING (msg_id)
JOIN firsts extra ON extra.uid = account.uid AND abs(extra.ts_ms - account.ts_ms) <= 3600000
WHERE extra.source_table = 'user_info_sup_msg'
