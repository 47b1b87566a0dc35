-- Per document, the bytes covered by a 400-byte string that starts more than once. Texts are handled as hex digits.
WITH texts AS MATERIALIZED (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), strings AS (
    SELECT doc_id, unnest(range(n_bytes - 399)) AS start,
        unnest([md5_number(substr(digits, 2 * first + 1, 800)) FOR first IN range(n_bytes - 399)]) AS digest
    FROM texts
), repeated AS (
    SELECT doc_id, start FROM strings QUALIFY count(*) OVER (PARTITION BY digest) > 1
), edges AS (
    SELECT doc_id, start,
        coalesce(start - lag(start) OVER in_order > 400, true) AS opens,
        coalesce(lead(start) OVER in_order - start > 400, true) AS closes
    FROM repeated WINDOW in_order AS (PARTITION BY doc_id ORDER BY start)
), runs AS (
    SELECT doc_id, list(start ORDER BY start) FILTER (opens) AS starts,
        list(start + 400 ORDER BY start) FILTER (closes) AS ends
    FROM edges GROUP BY doc_id
), cut AS (
    SELECT doc_id, n_bytes, coalesce(list_sum(ends) - list_sum(starts), 0)::BIGINT AS n_removed,
        coalesce(len(starts), 0) AS n_spans,
        [substr(digits, 2 * gap[1] + 1, 2 * (gap[2] - gap[1]))
            FOR gap IN list_zip(list_concat([0], ends), list_concat(starts, [n_bytes]))] AS gaps
    FROM texts LEFT JOIN runs USING (doc_id)
)
SELECT doc_id, n_bytes, n_removed, n_spans, sha256(unhex(array_to_string(gaps, ''))) AS kept_sha256,
    array_to_string([
        trim(decode(unhex(regexp_extract(gap, '^(?:[89AB].)*((?:[0-7].|[CD].{3}|E.{5}|F.{7})*)', 1))), chr(65533))
        FOR gap IN gaps], '') AS text,
    n_removed / greatest(n_bytes, 1) AS removed_share
FROM cut
