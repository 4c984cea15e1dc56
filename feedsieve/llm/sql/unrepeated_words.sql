WITH worded AS MATERIALIZED (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
  SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
    unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS phrase
  FROM worded
), flagged AS (
  SELECT doc_id, place, word, count(phrase) OVER (PARTITION BY phrase) > 1 AS starts_repeat FROM placed
), judged AS (
  SELECT doc_id, place, word,
    bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
  FROM flagged
), totals AS (
  SELECT doc_id, count(*) FILTER (removed) AS n_removed,
    string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
  FROM judged GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
  sha256(coalesce(kept, '')) AS kept_sha256
FROM worded LEFT JOIN totals USING (doc_id)
