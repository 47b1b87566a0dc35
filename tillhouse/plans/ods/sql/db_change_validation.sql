-- uses: envelopes
SELECT
    CASE
        WHEN payload IS NULL THEN 'null'
        WHEN body IS NULL THEN 'unreadable'
        WHEN starts_with(op, 'bootstrap-') THEN 'bootstrap'
        WHEN NOT is_change THEN 'incomplete'
        WHEN coalesce(len(json_keys(fields)), 0) = 0 THEN 'no_image'
        WHEN db IS DISTINCT FROM 'shop' THEN 'other_db'
        ELSE 'ok'
    END AS verdict,
    source_table,
    op,
    count(*) AS messages,
    count(DISTINCT payload) AS distinct_payloads
FROM envelopes
WHERE topic = 'db'
GROUP BY ALL
