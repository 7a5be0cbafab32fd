WITH lists AS (
    SELECT row_id, all_tokens(services) AS codes, all_tokens(service_fees) AS fees FROM dealer_rows
), elements AS (
    SELECT row_id, i, cell(codes[i]) AS code, cell_number(fees[i]) AS offer_fee
    FROM (SELECT *, generate_subscripts(if(len(codes) > 0, codes, fees), 1) AS i FROM lists)
)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY i))::INT AS pos, code, offer_fee
FROM elements
WHERE code IS NOT NULL OR offer_fee IS NOT NULL
