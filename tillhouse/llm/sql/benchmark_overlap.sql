-- Per document, the words that lie in 13 consecutive words of a benchmark item, or in the whole of a shorter item.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), passages AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
        unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS passage
    FROM split WHERE kind = 'item' AND len(words) > 0
), runs AS (
    SELECT id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[first:first + size - 1] FOR first IN range(1, len(words) - size + 2)]) AS passage
    FROM split, (SELECT DISTINCT size FROM passages) WHERE kind = 'document'
), hits AS (
    SELECT id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS position FROM runs JOIN passages USING (passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE kind = 'document'
