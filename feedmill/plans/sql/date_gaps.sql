SELECT row_id, date_diff('second', cell_time(start_date), cell_time(end_date)) AS gap_seconds
FROM hours_rows
