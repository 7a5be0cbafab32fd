WITH attached AS (
    SELECT d.row_id, count(h.row_id) > 0 AS has_opening, count(start_date) AS special_count,
        string_agg(start_date, '|' ORDER BY h.row_id) AS special_starts,
        max(h.row_id) FILTER (start_date IS NULL) AS regular_row_id
    FROM clean_dealers d LEFT JOIN clean_hours h USING (market_id, dealer_id, site_id)
    WHERE accepted
    GROUP BY d.row_id
)
SELECT a.*, h.weekday_no AS regular_weekday, h.remark AS regular_remark
FROM attached a LEFT JOIN clean_hours h ON h.row_id = a.regular_row_id
