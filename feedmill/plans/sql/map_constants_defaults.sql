SELECT row_id, manufacturer_name, coalesce(model_name, 'unknown') AS model_name,
    'any' AS transmission, color,
    if(year_produced IS NULL, 1900, cell_integer(year_produced)) AS year_produced,
    manufacturer_name IS NOT NULL AS accepted
FROM clean_cars
