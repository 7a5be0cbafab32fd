-- The terms that the statements share. A macro's arguments must have no brackets or commas.

CREATE MACRO unpadded(raw) AS
regexp_replace(raw, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g');

CREATE MACRO cell(raw) AS
CASE WHEN unpadded(raw) <> '' AND raw NOT IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', '#N/A')
    THEN raw END;

CREATE MACRO cell_number(raw) AS
CASE WHEN regexp_full_match(unpadded(raw), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast(unpadded(raw) AS DOUBLE)) THEN try_cast(unpadded(raw) AS DOUBLE) END;

CREATE MACRO cell_digits(raw) AS
CASE WHEN regexp_full_match(unpadded(raw), '[+-]?[0-9]+')
    THEN try_cast(unpadded(raw) AS BIGINT) END;

CREATE MACRO cell_integer(raw) AS
CASE WHEN regexp_full_match(unpadded(raw), '[+-]?[0-9]+') THEN try_cast(unpadded(raw) AS BIGINT)
    ELSE try_cast(trunc(cell_number(raw)) AS BIGINT) END;

CREATE MACRO cell_time(raw) AS
CASE WHEN regexp_full_match(raw, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND raw >= '0001' THEN try_cast(raw AS TIMESTAMP) END;

CREATE MACRO all_tokens(raw) AS
coalesce(string_split(cell(raw), ';'), []);

CREATE MACRO filled_tokens(raw) AS
list_filter(all_tokens(raw), lambda token: cell(token) IS NOT NULL);

CREATE MACRO comma_joined(items) AS
CASE WHEN items IS NOT NULL THEN coalesce(list_aggregate(items, 'string_agg', ','), '') END;

CREATE MACRO id_prefix_of(market) AS
concat(market.country, '_', CASE WHEN market.multilanguage THEN concat(market.lang, '_') END,
    market.owner_name, '_', market.extra_prefix);

CREATE MACRO at_home(doc, market) AS
list_contains(doc.brands, market.brand) AND doc.country = market.country
    AND (market.lang IS NULL OR doc.lang = market.lang);

CREATE MACRO is_in_scope(doc, market) AS
CASE WHEN market.lifecycle_owner IS NULL THEN at_home(doc, market)
    WHEN market.lifecycle_join = 'or'
        THEN at_home(doc, market) OR doc.owner_name = market.lifecycle_owner
    ELSE at_home(doc, market) AND doc.owner_name = market.lifecycle_owner END;

CREATE MACRO channel_of(path) AS
CASE WHEN contains(string_split(path, '/')[3], 'dark') THEN 'dark' ELSE 'live' END;

CREATE MACRO job_of(path) AS
list_filter(['feeds', 'mapping', 'finance'],
    lambda job: regexp_matches(path, job || '/upload/[A-Za-z0-9._-]+_[A-Za-z0-9_-]'))[-1];

CREATE VIEW routed_messages AS
SELECT DISTINCT notice_id, received_at, object_key, path[1] AS brand, path[2] AS country,
    CASE WHEN path IS NOT NULL THEN channel_of(object_key) END AS channel, job_of(object_key) AS job
FROM (
    SELECT *, CASE WHEN object_key LIKE '%/%/%' THEN string_split(object_key, '/') END AS path
    FROM (
        SELECT *, try_cast(event_json AS JSON) -> '$.Records[0].s3.object.key' AS key_json,
            CASE WHEN json_type(key_json) = 'VARCHAR' THEN key_json ->> '$' END AS object_key
        FROM notifications));

CREATE VIEW matched_files AS
WITH candidates AS (
    SELECT f.file_id, m.market_id, m.primary_model,
        CASE WHEN len(m.feeds) > 1
            THEN list_position(list_transform(m.feeds, lambda feed: feed.file_pattern), f.file_name)
            WHEN try(regexp_full_match(f.file_name, m.feeds[1].file_pattern)) THEN 1 END AS feed_no
    FROM feed_files f
    JOIN markets m ON f.folder = if(channel_of(f.folder) = 'dark', m.dark_folder, m.live_folder)
), takers AS (
    SELECT * FROM candidates WHERE feed_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY market_id) = 1
)
SELECT file_id, landed_at, channel_of(folder) AS channel, market_id, primary_model, feed_no,
    CASE WHEN market_id IS NOT NULL THEN 'matched'
        WHEN file_id IN (SELECT file_id FROM candidates) THEN 'bad_name'
        ELSE 'unknown_folder' END AS match_status
FROM feed_files LEFT JOIN takers USING (file_id);

CREATE VIEW clean_persons AS
SELECT row_id, market_id, feed_no, cell(person_id) AS person_id, cell(first_name) AS first_name,
    cell(last_name) AS last_name, cell(gender) AS gender, cell(source_country) AS source_country,
    cell(age) AS age
FROM person_rows;

CREATE VIEW accepted_persons AS
SELECT * REPLACE (cell_integer(age) AS age) FROM clean_persons
WHERE person_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL;

CREATE VIEW accepted_household AS
SELECT * FROM household_rows WHERE cell(person_id) IS NOT NULL AND cell(detail) IS NOT NULL;

CREATE VIEW clean_cars AS
SELECT *, manufacturer_name IS NOT NULL AND model_name IS NOT NULL AS accepted,
    coalesce(manufacturer_name, model_name, price, transmission, color, odometer_value,
        year_produced, engine_fuel, engine_has_gas, engine_type, engine_capacity, body_type,
        has_warranty) IS NULL AS blank
FROM (
    SELECT row_id, market_id, feed_no, sheet_no, sheet_priority,
        cell(manufacturer_name) AS manufacturer_name, cell(model_name) AS model_name,
        cell(price) AS price, cell(transmission) AS transmission, cell(color) AS color,
        cell(odometer_value) AS odometer_value, cell(year_produced) AS year_produced,
        cell(engine_fuel) AS engine_fuel, cell(engine_has_gas) AS engine_has_gas,
        cell(engine_type) AS engine_type, cell(engine_capacity) AS engine_capacity,
        cell(body_type) AS body_type, cell(has_warranty) AS has_warranty
    FROM car_rows);

CREATE VIEW clean_dealers AS
SELECT row_id, market_id, feed_no, cell_integer(d.dealer_id) AS dealer_id, cell(site_id) AS site_id,
    cell(group_id) AS group_id, cell(d.dealer_name) AS dealer_name, cell(street) AS street,
    cell(city) AS city, cell(postal_code) AS postal_code, cell(email) AS email,
    cell(phones) AS phones, cell(websites) AS websites, filled_tokens(services) AS services,
    cell(d.dealer_id) IS NOT NULL AND cell(d.dealer_name) IS NOT NULL AS accepted
FROM dealer_rows d;

CREATE VIEW clean_hours AS
SELECT row_id, market_id, cell_integer(dealer_id) AS dealer_id, cell(site_id) AS site_id,
    cell_integer(weekday_no) AS weekday_no, cell(start_date) AS start_date,
    cell(end_date) AS end_date, cell(remark) AS remark
FROM hours_rows;

CREATE VIEW stored_persons AS
SELECT * EXCLUDE (body), body ->> 'person_id' AS person_id, body ->> 'first_name' AS first_name,
    body ->> 'last_name' AS last_name, body ->> 'gender' AS gender,
    body ->> 'source_country' AS source_country, try_cast(body ->> 'age' AS BIGINT) AS age,
    body ->> 'full_name' AS full_name
FROM (SELECT *, try_cast(doc_json AS JSON) AS body FROM stored_docs)
WHERE collection_name = 'person';

CREATE VIEW live_persons AS
SELECT * FROM stored_persons WHERE channel = 'live';
