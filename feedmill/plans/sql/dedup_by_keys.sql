-- DuckDB's upper keeps every letter a single one, so the sharp s is spelled out first.
SELECT row_id, market_id, manufacturer_name, model_name, color, year_produced,
    count(*) OVER (PARTITION BY market_id, folded) AS copies
FROM (
    SELECT *, list_transform([manufacturer_name, model_name, color, year_produced],
        lambda part: upper(replace(part, 'ß', 'ss'))) AS folded
    FROM clean_cars WHERE accepted)
QUALIFY row_number() OVER (PARTITION BY market_id, folded ORDER BY feed_no, row_id) = 1
