WITH loading AS (
    FROM markets SEMI JOIN (FROM clean_dealers WHERE accepted) USING (market_id)
), judged AS (
    SELECT *, channel = 'live' AND EXISTS (FROM loading m WHERE is_in_scope(d, m)) AS due
    FROM stored_docs d WHERE collection_name = 'dealer'
)
SELECT stored_id, channel, if(due, '1', j.soft_del) AS soft_del,
    due AND j.soft_del IS DISTINCT FROM '1' AS changed
FROM judged j
