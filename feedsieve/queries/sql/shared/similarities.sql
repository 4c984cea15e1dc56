-- Ratcliff/Obershelp: match the longest common run, then the pieces to its left and to its right.
WITH RECURSIVE pairs AS (
    SELECT lower(trim(status, (FROM white_space))) AS spelling,
           unnest(['active', 'inactive', 'banned']) AS label
    FROM customer_cells
    UNION
    SELECT c.spelling, k.spelling FROM category_readings c JOIN known_spellings k USING (field)
), pieces(spelling, label, matched, piece) AS (
    SELECT spelling, label, 0::BIGINT, [spelling, label] FROM pairs WHERE spelling <> ''
    UNION ALL
    SELECT spelling, label, -run[1],
           unnest([[left(piece[1], run[2] - 1), left(piece[2], run[3] - 1)],
                   [substr(piece[1], run[2] - run[1]), substr(piece[2], run[3] - run[1])]])
    FROM (SELECT *, list_min(list_filter(flatten(
              [[[-size, instr(piece[1], substr(piece[2], place, size)), place]
                FOR size IN range(1, length(piece[2]) - place + 2)]
               FOR place IN range(1, length(piece[2]) + 1)]), lambda found: found[2] > 0)) AS run
          FROM pieces)
    WHERE run IS NOT NULL
)
-- Each run is listed twice, once with either piece.
SELECT spelling, label, sum(matched) / (length(spelling) + length(label)) AS score
FROM pieces GROUP BY spelling, label
