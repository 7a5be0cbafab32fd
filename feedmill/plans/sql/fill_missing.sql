SELECT row_id, cell(m.source_field) AS source_field,
    coalesce(cell(m.target_field), '') AS target_field,
    coalesce(len(value_pairs), 0)::INT AS pair_count,
    (cell(m.source_field) IS NULL)::INT + (cell(m.target_field) IS NULL)::INT
        + (value_pairs IS NULL)::INT AS filled_count
FROM mapping_rows m
