WITH lists AS (
    SELECT row_id, all_tokens(phones) AS numbers, all_tokens(phone_types) AS kinds FROM dealer_rows
), elements AS (
    SELECT row_id, i, cell(numbers[i]) AS phone, cell(kinds[i]) AS phone_type
    FROM (SELECT *, generate_subscripts(if(len(numbers) > 0, numbers, kinds), 1) AS i FROM lists)
)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY i))::INT AS pos, phone, phone_type
FROM elements
WHERE phone IS NOT NULL OR phone_type IS NOT NULL
