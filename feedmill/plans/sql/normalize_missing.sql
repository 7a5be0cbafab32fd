SELECT row_id,
    row_number() OVER (PARTITION BY market_id, feed_no, sheet_no ORDER BY row_id) AS row_no,
    * EXCLUDE (row_id, market_id, feed_no, sheet_no, sheet_priority, accepted, blank)
FROM clean_cars
WHERE NOT blank
