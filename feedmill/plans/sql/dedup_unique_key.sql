SELECT market_id, person_id, row_id, feed_no, first_name, last_name, gender, source_country, age,
    count(*) OVER (PARTITION BY market_id, person_id) - 1 AS dropped
FROM accepted_persons
QUALIFY row_number() OVER (PARTITION BY market_id, person_id ORDER BY feed_no, row_id) = 1
