WITH people AS (
    SELECT market_id, person_id,
        any_value(first_name || ' ' || last_name ORDER BY feed_no DESC, row_id DESC) AS full_name,
        any_value(gender ORDER BY feed_no DESC, row_id DESC) AS gender,
        any_value(source_country ORDER BY feed_no DESC, row_id DESC) AS source_country,
        any_value(age ORDER BY feed_no DESC, row_id DESC) AS age
    FROM accepted_persons GROUP BY market_id, person_id
), jobs AS (
    SELECT market_id, person_id, string_agg(detail, '|' ORDER BY seen) AS occupations
    FROM (
        SELECT market_id, person_id, detail, min(row_id) AS seen
        FROM accepted_household WHERE sheet_no = 1 GROUP BY ALL)
    GROUP BY market_id, person_id
), sizes AS (
    SELECT market_id, person_id, any_value(cell_integer(detail) ORDER BY row_id DESC) AS members
    FROM accepted_household WHERE sheet_no = 2 GROUP BY market_id, person_id
)
SELECT people.*, occupations, members, owner_name, country, lang
FROM people
JOIN markets USING (market_id)
LEFT JOIN jobs USING (market_id, person_id)
LEFT JOIN sizes USING (market_id, person_id)
