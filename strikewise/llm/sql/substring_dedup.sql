-- A word goes if a window of 50 words around it also starts in a document with a smaller id.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER ahead) AS content
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeated AS (
    SELECT doc_id, place, true AS starts_repeat
    FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), kept AS (
    SELECT doc_id, place, word
    FROM placed LEFT JOIN repeated USING (doc_id, place)
    QUALIFY count(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) = 0
), rests AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN rests USING (doc_id)
