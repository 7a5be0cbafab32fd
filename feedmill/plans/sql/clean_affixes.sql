WITH unprefixed AS (
    SELECT row_id, if(odometer_value LIKE 'ca. %', odometer_value[5:], cell(odometer_value)) AS rest
    FROM car_rows
), stripped AS (
    SELECT row_id, if(rest LIKE '% km', left(rest, -3), rest) AS rest FROM unprefixed
)
SELECT row_id, cell(rest) AS cleaned, cell_integer(rest) AS km FROM stripped
