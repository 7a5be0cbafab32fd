WITH judged AS (
    SELECT market_id, sheet_no, row_id IN (SELECT row_id FROM accepted_household) AS accepted,
        EXISTS (
            FROM accepted_persons p WHERE p.market_id = h.market_id AND p.person_id = h.person_id
        ) AS has_person
    FROM household_rows h
    WHERE cell(person_id) IS NOT NULL OR cell(detail) IS NOT NULL
)
SELECT market_id, sheet_no, count(*) AS total, count(*) FILTER (accepted) AS passed_before,
    count(*) FILTER (accepted AND NOT has_person) AS rule_rejects,
    count(*) FILTER (accepted AND has_person) AS passed,
    count(*) FILTER (NOT (accepted AND has_person)) AS failed
FROM judged
GROUP BY market_id, sheet_no
