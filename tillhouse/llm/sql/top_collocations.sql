WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) cut(piece)
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT lang, phrase, width, count(*) AS a
    FROM (
        SELECT lang, width, unnest([
            array_to_string(words[first : first + width - 1], ' ') FOR first IN range(1, len(words) - width + 2)
        ]) AS phrase
        FROM pieces, range(1, 5) widths(width)
    )
    GROUP BY ALL HAVING a >= 30
), cuts AS (
    SELECT lang, phrase, a, string_split(phrase, ' ') AS words, unnest(range(1, width)) AS k FROM frequent
), scored AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, tail.a AS r, (2000000::HUGEINT * c.a // (l + r))::BIGINT AS score
    FROM cuts c
    JOIN frequent head ON head.lang = c.lang AND head.phrase = array_to_string(words[1 : k], ' ')
    JOIN frequent tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1 :], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), contained AS (
    SELECT lang, array_to_string(string_split(phrase, ' ')[first : last], ' ') AS phrase, a
    FROM frequent, range(1, 4) firsts(first), range(2, 5) lasts(last)
    WHERE first < last AND last <= width AND last - first + 1 < width
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang)
WHERE NOT EXISTS (
    FROM contained longer
    WHERE longer.lang = scored.lang AND longer.phrase = scored.phrase AND 100 * longer.a >= 80 * scored.a
)
QUALIFY rank <= 2000
