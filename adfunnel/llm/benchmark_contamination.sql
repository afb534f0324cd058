-- Per document, the words that lie in a benchmark window: ten words of an item, or all of a shorter one.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM worded JOIN sizes ON side = 'document' OR size = least(len(words), 10)
), hits AS (
    SELECT found.id AS doc_id, item.id::VARCHAR AS item_id, unnest(range(found.start, found.start + found.size)) AS word
    FROM windows AS found JOIN windows AS item USING (passage)
    WHERE found.side = 'document' AND item.side = 'item'
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals ON id = totals.doc_id
WHERE side = 'document'
