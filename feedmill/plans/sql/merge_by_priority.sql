WITH assigned AS (
    SELECT *, if(feed_no = min(feed_no) OVER (PARTITION BY market_id), row_id,
        first_value(row_id) OVER (PARTITION BY market_id, person_id ORDER BY feed_no, row_id)
    ) AS record
    FROM accepted_persons
)
SELECT record AS row_id, market_id, person_id,
    any_value(first_name ORDER BY feed_no DESC, a.row_id DESC) AS first_name,
    any_value(last_name ORDER BY feed_no DESC, a.row_id DESC) AS last_name,
    any_value(gender ORDER BY feed_no DESC, a.row_id DESC) AS gender,
    any_value(source_country ORDER BY feed_no DESC, a.row_id DESC) AS source_country,
    any_value(age ORDER BY feed_no DESC, a.row_id DESC) AS age,
    count(*) AS source_rows
FROM assigned a
GROUP BY record, market_id, person_id
