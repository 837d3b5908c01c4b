WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark)
),
stretches AS (
    SELECT is_item, id, n_words, place, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS stretch
    FROM (
        SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts)
),
item_windows AS (
    SELECT id AS item_id, len(stretch) AS size, stretch AS phrase
    FROM stretches
    WHERE is_item AND len(stretch) = least(n_words, 13)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS items
    FROM (
        SELECT id AS doc_id, item_id, unnest(range(place, place + size)) AS word
        FROM stretches JOIN item_windows ON stretch[1] = phrase[1]
        WHERE NOT is_item AND stretch[size] = phrase[size] AND stretch[:size] = phrase)
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON hits.doc_id = texts.id
WHERE NOT is_item
