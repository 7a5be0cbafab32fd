SELECT row_id, coalesce(array_to_string(firsts, ';'), '') AS services, len(firsts)::INT AS kept,
    (len(d.services) - len(firsts))::INT AS removed
FROM (
    SELECT *, list_filter(services, lambda code, i: list_position(services, code) = i) AS firsts
    FROM clean_dealers) d
