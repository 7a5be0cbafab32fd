WITH sent AS (
    SELECT 'person' AS model, row_id, market_id, feed_no, person_id,
        first_name || ' ' || last_name AS full_name, age, NULL AS detail
    FROM accepted_persons
    UNION ALL
    SELECT if(sheet_no = 1, 'occupation', 'dependent'), row_id, market_id, NULL, person_id, NULL,
        NULL, detail
    FROM accepted_household WHERE sheet_no IN (1, 2)
), unified AS (
    SELECT sent.* REPLACE (
        coalesce(if(multilanguage, cell_digits(person_id)::VARCHAR, NULL), person_id) AS person_id)
    FROM sent JOIN markets USING (market_id)
), merged AS (
    SELECT model, any_value(row_id ORDER BY feed_no, row_id) AS row_id, market_id, person_id,
        any_value(full_name ORDER BY feed_no DESC, row_id DESC) AS full_name,
        any_value(age ORDER BY feed_no DESC, row_id DESC) AS age, count(*) AS source_rows,
        NULL AS detail
    FROM unified WHERE model = 'person' GROUP BY model, market_id, person_id
    UNION ALL
    SELECT model, row_id, market_id, person_id, NULL, NULL, NULL, detail
    FROM unified WHERE model <> 'person'
)
SELECT model, row_id,
    concat(if(model = primary_model, id_prefix_of(m), ''), model, ':', row_id) AS doc_id,
    market_id, person_id, full_name, age, source_rows,
    if(model = 'occupation', detail, NULL) AS occupation,
    if(model = 'dependent', cell_integer(detail), NULL) AS members,
    comma_joined(brands) AS brands, owner_name, country, lang
FROM merged JOIN markets m USING (market_id)
QUALIFY multilanguage IS NOT TRUE
    OR bool_or(model = 'person' AND coalesce(age, 18) >= 18)
        OVER (PARTITION BY market_id, person_id)
