SELECT stored_id, country, person_id, full_name, age
FROM live_persons
WHERE age >= 65
ORDER BY stored_id
LIMIT 1
