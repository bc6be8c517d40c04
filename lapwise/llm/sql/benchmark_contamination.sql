WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT row_no, is_item, id, size, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM (SELECT row_no, is_item, id, size, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place
          FROM split, sizes
          WHERE NOT is_item OR size = least(len(words), 13))
    WINDOW ahead AS (
        PARTITION BY row_no, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = size
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT own.row_no, item.id::VARCHAR AS item,
                 unnest(range(own.place, own.place + own.size)) AS word_no
          FROM windows own JOIN windows item USING (phrase)
          WHERE item.is_item AND NOT own.is_item)
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (row_no)
WHERE NOT is_item
