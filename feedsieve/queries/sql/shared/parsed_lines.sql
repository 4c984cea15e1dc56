-- The content lines of every file, numbered from 0, with their fields; null if a quote stays open.
WITH unmarked AS (
    SELECT partition_date AS ingest_date, feed, file_id, line_id,
           regexp_replace(
               if(line_id = min(line_id) OVER (PARTITION BY partition_date, feed, file_id),
                  regexp_replace(line_text, '^\x{FEFF}', ''), line_text), '\r$', '') AS line
    FROM feed_lines WHERE feed IN ('customers', 'events', 'orders')
), cut AS (
    SELECT *, regexp_extract_all(line || ',', '(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*)?,') AS pieces
    FROM unmarked WHERE trim(line, (FROM white_space)) <> ''
)
SELECT ingest_date, feed, file_id, line_id,
       row_number() OVER (PARTITION BY ingest_date, feed, file_id ORDER BY line_id) - 1 AS record_no,
       CASE WHEN array_to_string(pieces, '') = line || ',' THEN [
           if(piece LIKE '"%',
              replace(regexp_extract(piece, '^"((?:[^"]|"")*)"', 1), '""', '"')
              || regexp_extract(piece, '^"(?:[^"]|"")*"(.*),$', 1),
              left(piece, length(piece) - 1))
           FOR piece IN pieces] END AS fields
FROM cut
