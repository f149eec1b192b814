-- Benchmark windows meet documents on their first word and are then compared in full.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + width - 1], ' ')
        FOR i IN range(1, len(words) - width + 2)]) AS content
    FROM items WHERE width > 0
), text_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS content
    FROM texts, (SELECT DISTINCT width FROM items WHERE width > 0)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM text_windows JOIN item_windows USING (content)
), totals AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, count(DISTINCT item_id) AS hit_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
    coalesce(hit_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    hit_words IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
