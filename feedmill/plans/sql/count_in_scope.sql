WITH claimed AS (
    SELECT market_id, channel, count(*) OVER (PARTITION BY stored_id) AS claims
    FROM stored_docs d JOIN markets m ON collection_name = primary_model AND is_in_scope(d, m)
)
SELECT market_id, channel, count(claims) AS in_scope, count(*) FILTER (claims > 1) AS shared
FROM (SELECT market_id, unnest(['live', 'dark']) AS channel FROM markets)
LEFT JOIN claimed USING (market_id, channel)
GROUP BY market_id, channel
