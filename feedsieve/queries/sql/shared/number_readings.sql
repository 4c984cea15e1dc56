-- Each distinct duration or amount text, and its number.
SELECT cell,
       CASE WHEN NOT regexp_matches(s, '(^|[^0-9])_|_([^0-9]|$)')
             AND regexp_full_match(replace(s, '_', ''), '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
            THEN try_cast(replace(s, '_', '') AS DOUBLE) END AS number
FROM (SELECT cell, lower(trim(cell, (FROM white_space))) AS s
      FROM (SELECT duration_ms AS cell FROM delivered_event_cells UNION SELECT amount FROM order_cells))
