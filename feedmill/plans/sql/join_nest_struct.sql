SELECT d.row_id, count(h.row_id) > 0 AS has_hours,
    any_value(weekday_no ORDER BY h.row_id DESC) AS weekday_no,
    any_value(start_date ORDER BY h.row_id DESC) AS start_date,
    any_value(end_date ORDER BY h.row_id DESC) AS end_date,
    any_value(remark ORDER BY h.row_id DESC) AS remark
FROM clean_dealers d LEFT JOIN clean_hours h USING (market_id, dealer_id, site_id)
WHERE accepted
GROUP BY d.row_id
