SELECT row_id,
    CASE WHEN lower(engine_has_gas) IN ('1', 'true', 'y', 'yes', 'x') THEN true
        WHEN lower(engine_has_gas) IN ('0', 'false', 'n', 'no') THEN false END AS engine_has_gas,
    CASE WHEN lower(has_warranty) IN ('1', 'true', 'y', 'yes', 'x') THEN true
        WHEN lower(has_warranty) IN ('0', 'false', 'n', 'no') THEN false END AS has_warranty
FROM car_rows
