WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT line, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT line, string_agg(word, ' ') OVER (
        PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT line, doc_id, count(shingle) AS size
    FROM split LEFT JOIN shingles USING (line)
    GROUP BY ALL
), common AS (
    SELECT one.line AS a, other.line AS b, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM common JOIN sizes one ON one.line = a JOIN sizes other ON other.line = b
    WHERE 100 * shared >= 85 * (one.size + other.size - shared)
), reached AS (
    SELECT line, doc_id AS other_id FROM split
    UNION SELECT b, other_id FROM reached JOIN links ON a = line
)
SELECT doc_id, size AS n_shingles, min(other_id) AS component_id
FROM sizes JOIN reached USING (line)
GROUP BY line, doc_id, size
