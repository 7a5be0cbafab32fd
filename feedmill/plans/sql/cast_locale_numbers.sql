SELECT row_id, cell_number(plain) AS price, plain IS NOT NULL AND price IS NULL AS invalid
FROM (SELECT row_id, replace(replace(price, '.', ''), ',', '.') AS plain FROM clean_cars)
