SELECT arrival_no, stripped AS email,
       coalesce(translate(stripped, (FROM white_space), '') = stripped
                AND stripped LIKE '_%@_%._%' AND stripped NOT LIKE '%@%@%', false) AS email_valid
FROM (SELECT arrival_no, trim(email, (FROM white_space)) AS stripped FROM customer_cells)
