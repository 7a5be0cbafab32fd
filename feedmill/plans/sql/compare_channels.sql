WITH people AS (
    SELECT owner_name, country,
        list(DISTINCT content ORDER BY content) FILTER (channel = 'live') AS live,
        list(DISTINCT content ORDER BY content) FILTER (channel = 'dark') AS dark
    FROM (
        SELECT *,
            json_array(first_name, last_name, gender, source_country, age)::VARCHAR AS content
        FROM stored_persons WHERE person_id IS NOT NULL AND channel IN ('live', 'dark'))
    GROUP BY owner_name, country, person_id
)
SELECT owner_name, country, count(*) FILTER (dark IS NULL) AS live_only,
    count(*) FILTER (live IS NULL) AS dark_only, count(*) FILTER (live = dark) AS same,
    count(*) FILTER (live <> dark) AS different
FROM people
GROUP BY owner_name, country
