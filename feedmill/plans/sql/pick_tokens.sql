SELECT row_id, cell(parts[1]) AS first_token, cell(parts[2]) AS second_token,
    cell(parts[-1]) AS last_token, cell(together) AS rejoined
FROM (
    SELECT row_id, string_split(model_name, '|') AS parts, array_to_string(parts, ',') AS together
    FROM clean_cars)
