WITH added AS (
    SELECT 'person' AS collection_name, market_id FROM accepted_persons
    UNION ALL
    SELECT if(sheet_no = 1, 'occupation', 'dependent'), market_id
    FROM accepted_household WHERE sheet_no IN (1, 2)
), afterwards AS (
    SELECT channel, collection_name, country, false AS is_added
    FROM stored_docs WHERE collection_name IN ('person', 'occupation', 'dependent')
    UNION ALL
    SELECT 'dark', collection_name, country, true FROM added JOIN markets USING (market_id)
)
SELECT channel, collection_name, country, count(*) FILTER (NOT is_added) AS docs_before,
    count(*) FILTER (is_added) AS docs_added, count(*) AS docs_after
FROM afterwards
GROUP BY channel, collection_name, country
