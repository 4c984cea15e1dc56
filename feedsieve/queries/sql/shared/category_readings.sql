-- Each distinct category text, its spelling and its canonical value.
SELECT c.field, c.cell, c.spelling, k.canonical
FROM (SELECT field, cell, lower(trim(cell, (FROM white_space))) AS spelling
      FROM (SELECT field, cell FROM category_cells
            UNION SELECT 'platform', platform FROM delivered_event_cells)) c
LEFT JOIN known_spellings k
  ON k.field = c.field AND k.spelling = if(c.field = 'currency', replace(c.spelling, ' ', ''), c.spelling)
