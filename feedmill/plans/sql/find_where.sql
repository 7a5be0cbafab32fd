WITH dealers AS (
    SELECT stored_id, channel, try_cast(body ->> 'dealer_id' AS BIGINT) AS dealer_id,
        body ->> 'city' AS city, body ->> '$.services[0].code' AS first_service
    FROM (SELECT *, try_cast(doc_json AS JSON) AS body FROM stored_docs)
    WHERE collection_name = 'dealer'
), wanted AS (
    SELECT cell_integer(dealer_id) AS dealer_id, cell(city) AS city, cell(code) AS first_service
    FROM (SELECT *, split_part(services, ';', 1) AS code FROM dealer_rows)
)
SELECT * FROM dealers SEMI JOIN wanted USING (dealer_id, city, first_service)
