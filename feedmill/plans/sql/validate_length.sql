WITH measured AS (
    SELECT row_id, list_filter([
        {'name': 'first_name', 'least': 2, 'actual': coalesce(length(first_name), 0)},
        {'name': 'last_name', 'least': 3, 'actual': coalesce(length(last_name), 0)},
        {'name': 'source_country', 'least': 2, 'actual': coalesce(length(source_country), 0)}
    ], lambda field: field.actual < field.least)[1] AS failure
    FROM clean_persons
)
SELECT row_id, failure IS NULL AS accepted, failure.name AS field_name, failure.least AS min_length,
    failure.actual::INT AS actual_length
FROM measured
