WITH counted AS (
    SELECT market_id, 'person' AS model, feed_no,
        row_id IN (SELECT row_id FROM accepted_persons) AS accepted
    FROM clean_persons
    WHERE coalesce(person_id, first_name, last_name, gender, source_country, age) IS NOT NULL
    UNION ALL
    SELECT market_id, 'jpcar', feed_no, accepted FROM clean_cars WHERE NOT blank
    UNION ALL
    SELECT market_id, 'dealer', feed_no,
        cell(dealer_id) IS NOT NULL AND cell(dealer_name) IS NOT NULL
    FROM dealer_rows
    WHERE len(list_filter(
        [dealer_id, site_id, group_id, dealer_name, street, city, postal_code, email, phones,
            phone_types, websites, services, service_fees, opened_on],
        lambda sent: cell(sent) IS NOT NULL)) > 0
), feeds AS (
    SELECT market_id, model, feed_no, count(*) AS n, count(*) FILTER (accepted) AS good
    FROM counted GROUP BY ALL
)
SELECT market_id, model, sum(n)::BIGINT AS total, sum(good)::BIGINT AS passed,
    sum(n - good)::BIGINT AS failed,
    string_agg(feed_no || ':' || good || '/' || n, ',' ORDER BY feed_no) AS by_feed
FROM feeds
GROUP BY market_id, model
