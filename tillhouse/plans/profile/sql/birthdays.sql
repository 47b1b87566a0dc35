-- Every user change with the labels that its birthday field gives on 2025-06-10.
-- uses: changes
SELECT
    msg_id,
    CASE WHEN regexp_full_match(new ->> 'birthday', '-?[0-9]{1,5}')
        THEN DATE '1970-01-01' + (new ->> 'birthday')::INT
    END AS born,
    CASE WHEN (new ->> 'birthday') IS NOT NULL THEN coalesce(born::VARCHAR, 'invalid_date') END AS birthday,
    CASE WHEN born <= DATE '2025-06-10' THEN (20250610 - strftime(born, '%Y%m%d')::INT) // 10000 END AS age,
    CASE
        WHEN age IS NULL THEN '未知'
        WHEN age BETWEEN 18 AND 24 THEN '18-24'
        WHEN age BETWEEN 25 AND 29 THEN '25-29'
        WHEN age BETWEEN 30 AND 34 THEN '30-34'
        WHEN age BETWEEN 35 AND 39 THEN '35-39'
        WHEN age BETWEEN 40 AND 49 THEN '40-49'
        ELSE '50'
    END AS age_group
FROM changes
WHERE source_table = 'user_info'
