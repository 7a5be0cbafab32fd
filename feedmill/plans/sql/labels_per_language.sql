SELECT market_id, lang, original_id,
    row_number() OVER (PARTITION BY market_id, lang ORDER BY min(row_id)) AS pos
FROM label_rows
WHERE label_type = 'service' AND cell(lang) IS NOT NULL AND cell(original_id) IS NOT NULL
GROUP BY market_id, lang, original_id
