SELECT row_id, cell_number(engine_capacity) AS litres,
    cell_integer(engine_capacity) AS whole_litres,
    engine_capacity IS NOT NULL AND litres IS NULL AS invalid
FROM clean_cars
