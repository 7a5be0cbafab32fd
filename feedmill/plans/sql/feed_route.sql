SELECT file_id, object_key, path[1] AS brand, path[2] AS country,
    CASE WHEN path IS NOT NULL THEN channel_of(object_key) END AS channel, job_of(object_key) AS job,
    CASE WHEN job IS NOT NULL THEN 'MONGODB' END AS database_name
FROM (
    SELECT file_id, folder || file_name AS object_key,
        CASE WHEN object_key LIKE '%/%/%' THEN string_split(object_key, '/') END AS path
    FROM feed_files)
