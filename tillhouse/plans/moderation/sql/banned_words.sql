-- The distinct words of all word lists.
SELECT DISTINCT regexp_replace(piece, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS word
FROM (
    SELECT unnest(regexp_split_to_array(content, '[,\r\n]')) AS piece
    FROM text_files
    WHERE starts_with(path_name, 'words/') AND ends_with(path_name, '.txt')
)
WHERE word <> ''
