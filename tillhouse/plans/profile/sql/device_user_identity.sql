-- uses: log_records
WITH RECURSIVE logins AS (
    SELECT DISTINCT 'device:' || nullif(mid, 'mid_0') AS a, 'user:' || nullif(uid, '') AS b FROM log_records
),
links AS (SELECT a, b FROM logins UNION SELECT b, a FROM logins),
reach AS (
    SELECT a AS member, a AS other FROM links WHERE a IS NOT NULL
    UNION
    SELECT member, b FROM reach JOIN links ON a = other WHERE b IS NOT NULL
)
SELECT
    split_part(member, ':', 1) AS kind,
    substr(member, strpos(member, ':') + 1) AS member_id,
    min(other) AS group_id,
    count(*) FILTER (starts_with(other, 'device:')) AS device_count,
    count(*) FILTER (starts_with(other, 'user:')) AS user_count
FROM reach
GROUP BY member
