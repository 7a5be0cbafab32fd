WITH objects AS (
    SELECT file_id, folder || file_name AS object_key,
        CASE WHEN object_key LIKE '%/%/%' THEN string_split(object_key, '/') END AS path
    FROM feed_files),
rules AS (
    SELECT market_id, primary_model, unnest(['live', 'dark']) AS database_name,
        unnest([live_folder, dark_folder]) AS folder
    FROM markets)
SELECT file_id, object_key, path[1] AS brand, path[2] AS country,
    CASE WHEN path IS NOT NULL THEN channel_of(object_key) END AS channel,
    'load_' || primary_model AS job, database_name
FROM objects LEFT JOIN rules ON starts_with(object_key, folder)
    AND regexp_full_match(object_key[length(folder) + 1:], '[^/]+')
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY market_id, database_name DESC) = 1
