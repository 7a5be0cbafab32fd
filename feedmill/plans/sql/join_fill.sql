WITH extra AS (
    SELECT market_id, dealer_id, site_id,
        any_value(street ORDER BY feed_no, row_id) AS street,
        any_value(city ORDER BY feed_no, row_id) AS city,
        any_value(postal_code ORDER BY feed_no, row_id) AS postal_code,
        any_value(email ORDER BY feed_no, row_id) AS email
    FROM clean_dealers WHERE feed_no <> 1 GROUP BY market_id, dealer_id, site_id
)
SELECT row_id, dealer_name,
    coalesce(p.street, c.street) AS street, coalesce(p.city, c.city) AS city,
    coalesce(p.postal_code, c.postal_code) AS postal_code, coalesce(p.email, c.email) AS email,
    (p.street IS NULL AND c.street IS NOT NULL)::INT + (p.city IS NULL AND c.city IS NOT NULL)::INT
        + (p.postal_code IS NULL AND c.postal_code IS NOT NULL)::INT
        + (p.email IS NULL AND c.email IS NOT NULL)::INT AS filled_count
FROM clean_dealers p LEFT JOIN extra c USING (market_id, dealer_id, site_id)
WHERE accepted AND feed_no = 1
