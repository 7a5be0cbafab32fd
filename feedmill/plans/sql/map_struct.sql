SELECT row_id, dealer_name,
    '{' || concat_ws(',',
        '"street":' || to_json(street),
        '"place":{' || concat_ws(',',
            '"city":' || to_json(city), '"postal_code":' || to_json(postal_code)) || '}'
    ) || '}' AS address_json
FROM clean_dealers
WHERE accepted
