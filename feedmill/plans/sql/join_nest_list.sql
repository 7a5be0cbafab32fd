SELECT p.row_id, p.market_id, p.person_id, count(h.row_id) AS occupation_count,
    string_agg(h.detail, '|' ORDER BY h.row_id) AS occupations
FROM accepted_persons p
LEFT JOIN (FROM accepted_household WHERE sheet_no = 1) h USING (market_id, person_id)
GROUP BY p.row_id, p.market_id, p.person_id
