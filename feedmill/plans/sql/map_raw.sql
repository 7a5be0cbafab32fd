SELECT row_id, cell(label_type) AS label_type, cell(lang) AS lang, cell(bare) AS original_id,
    label_value
FROM (
    SELECT *, if(original_id LIKE 'lbl:%', original_id[5:], original_id) AS bare FROM label_rows
    WHERE cell(original_id) IS NOT NULL AND cell(label_value) IS NOT NULL)
