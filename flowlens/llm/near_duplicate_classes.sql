WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 5, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
    FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * overlap >= 80 * (a.n_shingles + b.n_shingles - overlap)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
