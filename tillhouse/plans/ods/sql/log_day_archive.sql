-- uses: log_objects
SELECT
    coalesce('day=' || strftime(epoch_ms(if(ts < 1e10, ts * 1000, ts) + 28800000), '%Y%m%d'), 'error_bucket') AS bucket,
    count(*) AS messages,
    sum(strlen(payload))::BIGINT AS payload_bytes
FROM (SELECT payload, try_cast(regexp_extract(body ->> 'ts', '^[0-9]{1,13}$') AS BIGINT) AS ts FROM log_objects)
WHERE payload IS NOT NULL
GROUP BY ALL
