SELECT row_id, market_id,
    row_number() OVER (
        PARTITION BY market_id ORDER BY feed_no, sheet_priority NULLS LAST, sheet_no, row_id
    ) AS pos,
    feed_no, sheet_no, manufacturer_name, model_name
FROM clean_cars
WHERE accepted
