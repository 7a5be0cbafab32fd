WITH named AS (
    SELECT *, string_split(object_key, '/') AS path,
        string_split(split_part(path[-1], '.', 1), '_') AS tokens
    FROM mapping_rows
)
SELECT row_id, lower(tokens[4]) AS routing_id, path[1] AS brand, path[2] AS locale,
    tokens[3] AS lang,
    row_number() OVER (PARTITION BY routing_id, brand, locale, lang ORDER BY row_id) AS pos,
    coalesce(cell(source_field), '') AS source_field,
    coalesce(cell(target_field), '') AS target_field,
    coalesce(upper(mandatory_flag) = 'YES', false) AS is_mandatory,
    coalesce(upper(pii_flag) <> 'NO', true) AS is_pii,
    coalesce(upper(sensitive_flag) = 'YES', false) AS is_sensitive,
    coalesce(upper(hash_flag) = 'YES', false) AS is_hash,
    coalesce(len(value_pairs), 0) AS pair_count
FROM named
WHERE len(path) >= 2 AND len(tokens) >= 4
