WITH texts AS (
    SELECT 'document' AS kind, row_number() OVER () AS line, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', row_number() OVER (), item_id, text FROM benchmark
), terms AS MATERIALIZED (
    SELECT kind, line, id, term, count(*) AS tf
    FROM (
        SELECT kind, line, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY ALL
), held AS (
    SELECT *, sum(tf) OVER (PARTITION BY line) AS n, count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT line) OVER () AS all_documents, sum(tf) OVER () AS all_terms
    FROM terms
    WHERE kind = 'document'
), impacts AS (
    SELECT line, id, term, floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT AS w,
           100 - 75 + (75 * n * all_documents) // all_terms AS m,
           (1000000000 * tf) // (1000 * tf + 8 * m) AS impact
    FROM held
), scores AS (
    SELECT item.line AS item_line, item.id AS item_id, document.line, document.id AS doc_id,
           sum(item.tf * w * impact)::BIGINT AS score
    FROM terms item JOIN impacts document USING (term)
    WHERE item.kind = 'item'
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_line ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
