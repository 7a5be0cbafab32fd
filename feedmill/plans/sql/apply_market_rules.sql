WITH records AS (
    SELECT 'person' AS model, row_id, market_id, person_id,
        first_name || ' ' || last_name AS full_name, source_country
    FROM accepted_persons
    UNION ALL
    SELECT if(sheet_no = 1, 'occupation', 'dependent'), row_id, market_id, person_id, NULL, NULL
    FROM accepted_household WHERE sheet_no IN (1, 2)
)
SELECT r.*, comma_joined(brands) AS brands, owner_name, country, lang,
    if(model = primary_model, id_prefix_of(m), NULL) AS id_prefix,
    id_prefix || model || ':' || row_id AS doc_id
FROM records r JOIN markets m USING (market_id)
