WITH compared AS (
    SELECT *, to_json([person_id, first_name, last_name, gender, source_country, age]) AS content
    FROM clean_persons
)
SELECT * EXCLUDE (feed_no, content)
FROM compared r
WHERE feed_no = 1 AND NOT EXISTS (
    FROM compared l WHERE l.feed_no <> 1 AND l.market_id = r.market_id AND l.content = r.content)
