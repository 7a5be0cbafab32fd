WITH announced AS (
    SELECT object_key, count(*) AS n FROM routed_messages WHERE object_key IS NOT NULL GROUP BY 1
), landed AS (
    SELECT folder || file_name AS object_key, count(*) AS n FROM feed_files GROUP BY 1
)
SELECT object_key, coalesce(announced.n, 0) AS messages, coalesce(landed.n, 0) AS files,
    CASE WHEN files > messages THEN 'unannounced' WHEN files < messages THEN 'not_landed'
        ELSE 'balanced' END AS status
FROM announced FULL JOIN landed USING (object_key)
