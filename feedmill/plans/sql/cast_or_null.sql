SELECT row_id, cell_digits(year_produced) AS year_produced,
    cell_number(engine_capacity) AS engine_capacity,
    coalesce(has_warranty <> '', false) AS has_warranty
FROM car_rows
