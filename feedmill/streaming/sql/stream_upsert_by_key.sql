SELECT market_id, dealer_id, site_id, row_id, feed_no, dealer_name, street, city, postal_code, email
FROM clean_dealers
WHERE accepted AND dealer_id IS NOT NULL AND site_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market_id, dealer_id, site_id ORDER BY feed_no DESC, row_id DESC) = 1
