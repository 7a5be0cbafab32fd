WITH n AS (
    FROM accepted_persons SEMI JOIN markets USING (market_id)
    QUALIFY row_number() OVER (
        PARTITION BY market_id, person_id ORDER BY feed_no DESC, row_id DESC) = 1
), o AS (
    SELECT d.*, m.market_id
    FROM live_persons d JOIN markets m ON is_in_scope(d, m)
    WHERE person_id IS NOT NULL AND market_id IN (SELECT market_id FROM n)
    QUALIFY row_number() OVER (PARTITION BY market_id, person_id ORDER BY stored_id) = 1
), compared AS (
    SELECT market_id, person_id, row_id, stored_id,
        CASE WHEN stored_id IS NULL THEN 'added' WHEN row_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        concat_ws(',',
            if(n.first_name IS DISTINCT FROM o.first_name, 'first_name', NULL),
            if(n.last_name IS DISTINCT FROM o.last_name, 'last_name', NULL),
            if(n.gender IS DISTINCT FROM o.gender, 'gender', NULL),
            if(n.source_country IS DISTINCT FROM o.source_country, 'source_country', NULL),
            if(n.age IS DISTINCT FROM o.age, 'age', NULL)) AS differing
    FROM n FULL JOIN o USING (market_id, person_id)
)
SELECT market_id, person_id, change, if(change = 'changed', differing, NULL) AS changed_fields,
    row_id, stored_id
FROM compared
WHERE change <> 'changed' OR differing <> ''
