WITH judged AS (
    SELECT *,
        CASE WHEN regexp_full_match(postal_code, '[0-9]{5}') IS NOT TRUE THEN 'postal_code'
            WHEN regexp_full_match(email, '[A-Za-z0-9._-]+@[A-Za-z0-9.-]+') IS NOT TRUE THEN 'email'
        END AS field_name
    FROM clean_dealers
)
SELECT row_id, field_name IS NULL AS accepted, field_name,
    CASE field_name WHEN 'postal_code' THEN postal_code WHEN 'email' THEN email END AS bad_value
FROM judged
