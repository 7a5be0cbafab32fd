SELECT market_id, feed_no, count(*) AS total, count(*) FILTER (accepted) AS passed,
    count(*) FILTER (NOT accepted) AS failed,
    count(*) FILTER (manufacturer_name IS NULL) AS failed_on_maker
FROM clean_cars
WHERE NOT blank
GROUP BY market_id, feed_no
