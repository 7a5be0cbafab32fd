SELECT job, brand, country, channel, count(*) AS launches, min(received_at) AS first_at,
    max(received_at) AS last_at
FROM routed_messages
WHERE job IS NOT NULL
GROUP BY job, brand, country, channel
