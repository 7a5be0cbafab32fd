WITH incoming AS (
    FROM accepted_persons WHERE feed_no = 1
), loads AS (
    FROM markets JOIN (
        SELECT market_id, count(*) > count(DISTINCT person_id) AS failed
        FROM incoming GROUP BY market_id) USING (market_id)
)
SELECT stored_id, NULL::BIGINT AS row_id, person_id, soft_del,
    if(EXISTS (FROM loads m WHERE is_in_scope(d, m)), 'restored', 'untouched') AS origin
FROM live_persons d
WHERE NOT EXISTS (FROM loads m WHERE NOT failed AND is_in_scope(d, m))
UNION ALL
SELECT NULL, row_id, person_id, NULL, 'loaded'
FROM incoming JOIN loads d USING (market_id)
WHERE NOT d.failed AND NOT EXISTS (
    FROM loads m WHERE NOT m.failed AND m.market_id > d.market_id AND is_in_scope(d, m))
