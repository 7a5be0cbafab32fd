WITH claimed AS (
    SELECT stored_id, market_id
    FROM stored_docs d JOIN markets m ON is_in_scope(d, m) AND primary_model
        = if(collection_name IN ('occupation', 'dependent'), 'person', collection_name)
    WHERE primary_model IN ('person', 'automobile', 'car', 'jpcar', 'books', 'dealer')
)
SELECT stored_id, channel, collection_name, min(market_id) AS market_id,
    CASE count(market_id) WHEN 0 THEN 'unclaimed' WHEN 1 THEN 'owned' ELSE 'contested' END AS status
FROM stored_docs LEFT JOIN claimed USING (stored_id)
GROUP BY stored_id, channel, collection_name
