SELECT row_id,
    CASE WHEN value_pairs IS NOT NULL THEN coalesce(list_aggregate(
        list_transform(value_pairs, lambda pair: pair.source_value), 'string_agg', ', '), '')
        END AS source_values,
    CASE WHEN value_pairs IS NOT NULL THEN coalesce(list_aggregate(
        list_transform(value_pairs, lambda pair: pair.target_value), 'string_agg', '|'), '')
        END AS target_values
FROM mapping_rows
