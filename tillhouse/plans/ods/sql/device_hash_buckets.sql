SELECT
    if(lower(msg_key) = 'mid_0', '9001', printf('%04d', ('0x' || right(md5(msg_key), 3))::INT % 128)) AS bucket,
    count(*) AS messages,
    count(DISTINCT msg_key) AS devices
FROM topic_log
WHERE msg_key IS NOT NULL
GROUP BY ALL
