-- uses: log_records
WITH RECURSIVE lexicon AS (
    SELECT list(word) AS words
    FROM (
        SELECT unnest(regexp_split_to_array(content, '\r?\n')) AS word
        FROM text_files
        WHERE starts_with(path_name, 'lexicon/')
    )
    WHERE regexp_full_match(word, '[一-龥]+')
),
walk AS (
    SELECT DISTINCT search_item AS phrase, 0 AS seq, '' AS keyword, search_item AS rest
    FROM log_records
    WHERE is_page_view AND search_item IS NOT NULL
    UNION ALL
    SELECT
        phrase,
        seq + 1,
        coalesce(
            list_max([word FOR word IN words IF starts_with(remaining, word)]),
            regexp_extract(remaining, '^([A-Za-z0-9]+|.)')
        ),
        remaining
    FROM (
        SELECT
            *,
            (SELECT words FROM lexicon) AS words,
            regexp_replace(substr(rest, length(keyword) + 1), '^[^A-Za-z0-9一-龥]+', '') AS remaining
        FROM walk
    )
    WHERE remaining <> ''
)
SELECT phrase, seq, lower(keyword) AS keyword FROM walk WHERE seq > 0
