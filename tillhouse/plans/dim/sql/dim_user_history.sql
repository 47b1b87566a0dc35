-- uses: changes
SELECT id, ts_ms AS valid_from_ms, valid_to_ms, row_number() OVER (PARTITION BY id ORDER BY ts_ms)::INT AS version,
    state[1] AS nick_name, state[2] AS email, state[3] AS user_level, state[4] AS birthday, state[5] AS gender
FROM (
    SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS valid_to_ms
    FROM (
        SELECT * FROM (
            SELECT id, ts_ms, if(op = 'd', NULL, [
                (fields ->> 'nick_name'), (fields ->> 'email'), (fields ->> 'user_level'),
                (fields ->> 'birthday'), (fields ->> 'gender')]) AS state
            FROM changes
            WHERE source_table = 'user_info' AND db = 'shop' AND id <> ''
            QUALIFY row_number() OVER (PARTITION BY id, ts_ms ORDER BY msg_id DESC) = 1
        )
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY ts_ms)
    )
)
WHERE state IS NOT NULL
