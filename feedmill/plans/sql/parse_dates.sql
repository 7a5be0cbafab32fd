SELECT row_id,
    CASE WHEN regexp_full_match(opened_on, '\d\d?/\d\d?/\d{4}') AND opened_on NOT LIKE '%0000'
        THEN try_strptime(opened_on, '%d/%m/%Y') END AS opened_at,
    cell(opened_on) IS NOT NULL AND opened_at IS NULL AS invalid
FROM dealer_rows
