WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT line, doc_id, len(words) AS word_count, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingled AS (
    SELECT DISTINCT line, doc_id, concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM placed
    WINDOW in_order AS (PARTITION BY line ORDER BY place)
    QUALIFY place <= greatest(word_count - 2, 1)
), sizes AS (
    SELECT line, count(*) AS size FROM shingled GROUP BY line
), postings AS (
    SELECT DISTINCT doc_id, size, shingle FROM shingled JOIN sizes USING (line) WHERE doc_id IS NOT NULL
), links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.doc_id, one.size, other.doc_id, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reachable(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT reachable.a, links.b FROM reachable JOIN links ON links.a = reachable.b
), smallest AS (
    SELECT a AS doc_id, min(b) AS smallest_id FROM reachable GROUP BY a
)
SELECT doc_id,
       coalesce(size, 0) AS n_shingles,
       coalesce(smallest_id, doc_id) AS component_id,
       doc_id IS NOT DISTINCT FROM coalesce(smallest_id, doc_id) AS kept
FROM worded LEFT JOIN sizes USING (line) LEFT JOIN smallest USING (doc_id)
