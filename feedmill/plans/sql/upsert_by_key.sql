WITH incoming AS (
    FROM accepted_persons JOIN markets USING (market_id)
    QUALIFY row_number() OVER (
        PARTITION BY owner_name, country, person_id ORDER BY feed_no DESC, row_id DESC) = 1
)
SELECT stored_id, NULL::BIGINT AS row_id, 'kept' AS action, owner_name, country, person_id,
    first_name, last_name, gender, source_country, age
FROM live_persons ANTI JOIN incoming USING (owner_name, country, person_id)
UNION ALL
SELECT NULL, row_id, if(known, 'updated', 'inserted'), owner_name, country, person_id,
    first_name, last_name, gender, source_country, age
FROM incoming
LEFT JOIN (SELECT DISTINCT owner_name, country, person_id, true AS known FROM live_persons)
    USING (owner_name, country, person_id)
