WITH texts AS (
  SELECT doc_id, NULL AS item_id, NULL AS item_no, text FROM documents
  UNION ALL
  SELECT NULL, item_id, row_number() OVER (), text
  FROM (SELECT DISTINCT item_id::VARCHAR AS item_id, text FROM benchmark)
), worded AS MATERIALIZED (
  SELECT doc_id, item_id, item_no, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), item_windows AS MATERIALIZED (
  SELECT item_id, item_no, size, unnest(range(len(words) - size + 1)) AS item_start,
    unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS phrase
  FROM (SELECT *, least(len(words), 13) AS size FROM worded WHERE item_no IS NOT NULL AND len(words) > 0)
), document_windows AS (
  SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
    unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS phrase
  FROM worded JOIN (SELECT DISTINCT size FROM item_windows) ON len(words) >= size
  WHERE item_no IS NULL
), occurrences AS MATERIALIZED (
  SELECT * EXCLUDE (phrase),
    start - row_number() OVER (PARTITION BY doc_id, item_no, start - item_start ORDER BY start) AS run
  FROM document_windows JOIN item_windows USING (phrase)
), hits AS (
  SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
  FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM occurrences)
  GROUP BY doc_id
), matches AS (
  SELECT doc_id, min(start) AS first_word, max(start + size) - min(start) AS length
  FROM occurrences GROUP BY doc_id, item_no, start - item_start, run
), longest AS (
  SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY length DESC, first_word) = 1
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(items, '')) AS items_sha256,
  coalesce(20 * hits.n_hit >= len(words), false) AS contaminated,
  coalesce(length, 0) AS longest_match, first_word AS longest_match_start
FROM worded LEFT JOIN hits USING (doc_id) LEFT JOIN longest USING (doc_id)
WHERE item_no IS NULL
