WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS parts
  FROM documents
),
words AS (
  SELECT doc_id, len(parts) AS n, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
  FROM split
),
shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
  FROM words
  WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY count(*) OVER five = least(n, 5)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
meetings AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
  FROM shingles a JOIN shingles b USING (shingle)
  GROUP BY ALL
),
links AS (
  SELECT one, other
  FROM meetings JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared >= 75 * (a.size + b.size - shared)
),
reachable(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
