SELECT row_id,
    left(cell_time(start_date)::VARCHAR, if(country = 'jp', 10, 16)) AS start_text,
    left(cell_time(end_date)::VARCHAR, if(country = 'jp', 10, 16)) AS end_text
FROM hours_rows LEFT JOIN markets USING (market_id)
