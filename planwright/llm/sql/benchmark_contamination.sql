-- Every window of every item, looked for at every place of every document.
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark
    )
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT id, is_item, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda i: struct_pack(place := i, passage := array_to_string(words[i:i + width - 1], ' '))
    ), max_depth := 2)
    FROM texts, widths
    WHERE NOT is_item OR width = least(len(words), 10)
),
hits AS (
    SELECT doc.id, count(DISTINCT doc.place + step) AS n_hit,
        list_sort(list_distinct(list(item.id::VARCHAR))) AS items
    FROM windows doc
    JOIN windows item USING (passage), range(10) steps(step)
    WHERE item.is_item AND NOT doc.is_item AND step < doc.width
    GROUP BY doc.id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts
LEFT JOIN hits USING (id)
WHERE NOT is_item
