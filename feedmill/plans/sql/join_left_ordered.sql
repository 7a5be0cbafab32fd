SELECT p.market_id,
    row_number() OVER (PARTITION BY p.market_id ORDER BY feed_no, p.row_id, h.row_id) AS pos,
    p.row_id AS left_row_id, h.row_id AS right_row_id, p.person_id, last_name,
    cell_integer(detail) AS members
FROM clean_persons p
LEFT JOIN (FROM household_rows WHERE sheet_no = 2) h USING (market_id, person_id)
