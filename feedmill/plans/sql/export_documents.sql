SELECT row_id, '{' || concat_ws(',',
    '"dealer_id":' || dealer_id,
    '"site_id":' || to_json(site_id),
    '"dealer_name":' || to_json(dealer_name),
    '"address":{' || concat_ws(',',
        '"street":' || to_json(street),
        '"city":' || to_json(city),
        '"postal_code":' || to_json(postal_code)) || '}',
    '"services":' || to_json(services),
    '"brands":' || to_json(brands),
    '"owner_name":' || to_json(owner_name),
    '"country":' || to_json(country),
    '"lang":' || to_json(lang)) || '}' AS document
FROM clean_dealers JOIN markets USING (market_id)
WHERE accepted
