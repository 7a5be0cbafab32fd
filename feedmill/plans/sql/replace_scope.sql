SELECT stored_id, NULL::BIGINT AS row_id, person_id, comma_joined(brands) AS brands, owner_name,
    country, lang
FROM live_persons d
WHERE NOT EXISTS (
    FROM markets m SEMI JOIN accepted_persons USING (market_id) WHERE is_in_scope(d, m))
UNION ALL
SELECT NULL, row_id, person_id, comma_joined(brands), owner_name, country, lang
FROM accepted_persons JOIN markets USING (market_id)
