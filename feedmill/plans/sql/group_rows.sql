SELECT row_id, market_id, manufacturer_name, model_name,
    row_number() OVER (together ORDER BY feed_no, row_id) AS pos,
    count(*) OVER together AS group_size
FROM clean_cars
WINDOW together AS (PARTITION BY market_id, manufacturer_name, model_name)
