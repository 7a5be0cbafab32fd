WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY market_id, dealer_id, site_id ORDER BY feed_no DESC, row_id DESC) AS age
    FROM clean_dealers
    WHERE accepted AND dealer_id IS NOT NULL AND site_id IS NOT NULL
), judged AS (
    SELECT *, if(policy = 'first', -age, age) AS turn, policy <> 'last_even_null' OR age = 1 AS used
    FROM (SELECT *, unnest(['first', 'last', 'last_even_null']) AS policy FROM ranked)
)
SELECT market_id, dealer_id, site_id, policy,
    any_value(dealer_name ORDER BY turn) FILTER (used) AS dealer_name,
    any_value(email ORDER BY turn) FILTER (used) AS email,
    any_value(street ORDER BY turn) FILTER (used) AS street,
    any_value(city ORDER BY turn) FILTER (used) AS city,
    any_value(postal_code ORDER BY turn) FILTER (used) AS postal_code,
    coalesce(array_to_string(flatten(list(services ORDER BY age DESC)), ';'), '') AS services
FROM judged
GROUP BY market_id, dealer_id, site_id, policy
