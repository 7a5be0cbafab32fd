SELECT file_id, string_split(folder, '/')[1] AS brand, string_split(folder, '/')[2] AS country,
    string_split(split_part(file_name, '.', 1), '_')[3] AS lang,
    string_split(split_part(file_name, '.', 1), '_')[4] AS routing_id
FROM feed_files
