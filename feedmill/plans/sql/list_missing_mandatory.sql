SELECT row_id, market_id, feed_no,
    concat_ws(', ', if(person_id IS NULL, 'person_id', NULL),
        if(first_name IS NULL, 'first_name', NULL),
        if(last_name IS NULL, 'last_name', NULL)) AS missing_fields,
    (person_id IS NULL)::INT + (first_name IS NULL)::INT + (last_name IS NULL)::INT AS missing_count
FROM clean_persons
WHERE missing_count > 0
