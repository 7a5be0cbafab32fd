WITH lists AS (
    SELECT row_id, filled_tokens(service_fees) AS fees,
        list_filter(
            string_split(regexp_replace(regexp_replace(cell(websites), '^\[', ''), '\]$', ''), '|'),
            lambda site: cell(site) IS NOT NULL) AS sites
    FROM dealer_rows
)
SELECT row_id, 'websites' AS list_name, generate_subscripts(sites, 1)::INT AS pos,
    unnest(sites) AS text_value, NULL::DOUBLE AS number_value
FROM lists
UNION ALL
SELECT row_id, 'service_fees', pos::INT, NULL, cell_number(fee)
FROM (SELECT row_id, generate_subscripts(fees, 1) AS pos, unnest(fees) AS fee FROM lists)
