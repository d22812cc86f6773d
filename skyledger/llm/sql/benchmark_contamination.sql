WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS line, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, line, width, unnest(range(len(words) - width + 1)) AS first, unnest(
        [array_to_string(words[place + 1:place + width], ' ') FOR place IN range(len(words) - width + 1)]) AS wording
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT doc.line, item.id::VARCHAR AS item_id, unnest(range(doc.first, doc.first + doc.width)) AS word
    FROM windows doc JOIN windows item USING (wording) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (line) WHERE NOT is_item GROUP BY line, id
