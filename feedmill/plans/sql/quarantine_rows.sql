WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY market_id, feed_no ORDER BY row_id) AS row_no,
        CASE WHEN person_id IS NULL THEN ['person_id', 'mandatory', 'cannot be NULL']
            WHEN length(person_id) < 4 THEN ['person_id', 'length', 'needs 4 or more characters']
            WHEN NOT regexp_full_match(person_id, '[0-9]+')
                THEN ['person_id', 'regex', 'does not match [0-9]+']
            WHEN first_name IS NULL THEN ['first_name', 'mandatory', 'cannot be NULL']
            WHEN length(first_name) < 2 THEN ['first_name', 'length', 'needs 2 or more characters']
            WHEN last_name IS NULL THEN ['last_name', 'mandatory', 'cannot be NULL'] END AS failure
    FROM clean_persons
)
SELECT row_id, market_id, feed_no, row_no, failure[1] AS field_name, failure[2] AS failed_check,
    format('sheet: 0, Item: {}, error: Field ''{}'' {}.', row_no, failure[1], failure[3]) AS message
FROM judged
WHERE failure IS NOT NULL
