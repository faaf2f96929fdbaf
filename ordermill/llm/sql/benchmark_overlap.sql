WITH texts AS (
    SELECT row_number() OVER (ORDER BY is_item, doc_id, item_id, text) AS row_no, is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
), words AS (
    SELECT row_no, is_item, item_id, least(len(words), 10) AS width,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), stretches AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), phrases AS (
    SELECT DISTINCT item_id, width, ahead AS phrase FROM stretches WHERE is_item AND len(ahead) = width
), windows AS (
    SELECT row_no, place, ahead[:widths.width] AS phrase
    FROM stretches JOIN (SELECT DISTINCT width FROM phrases) AS widths ON widths.width <= len(ahead)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT row_no, item_id, unnest(range(place, place + width)) AS hit FROM windows JOIN phrases USING (phrase))
    GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
