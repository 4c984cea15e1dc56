WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingled AS MATERIALIZED (
  SELECT doc_id, CASE WHEN len(words) < 2 THEN words
    ELSE list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) END AS shingles
  FROM worded
), held AS MATERIALIZED (
  SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), links AS MATERIALIZED (
  SELECT one.doc_id AS one_id, other.doc_id AS other_id
  FROM held AS one JOIN held AS other USING (shingle)
  WHERE one.doc_id <> other.doc_id
  GROUP BY one.doc_id, other.doc_id, one.size, other.size
  HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
  SELECT doc_id, doc_id AS origin FROM shingled
  UNION
  SELECT other_id, origin FROM reached JOIN links ON one_id = doc_id WHERE origin < other_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM shingled JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
