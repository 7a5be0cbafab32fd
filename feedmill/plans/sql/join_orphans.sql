WITH children AS (
    SELECT 'household_rows' AS child_table, row_id, market_id, cell(person_id) AS link
    FROM household_rows
    UNION ALL
    SELECT 'hours_rows', row_id, market_id, dealer_id || ' ' || site_id FROM clean_hours
), parents AS (
    SELECT 'household_rows' AS child_table, market_id, person_id AS link,
        row_id IN (SELECT row_id FROM accepted_persons) AS accepted
    FROM clean_persons
    UNION
    SELECT 'hours_rows', market_id, dealer_id || ' ' || site_id, accepted FROM clean_dealers
)
SELECT child_table, row_id, market_id,
    CASE WHEN link IS NULL THEN 'missing_key' WHEN count(accepted) > 0 THEN 'parent_rejected'
        ELSE 'no_parent' END AS reason
FROM children LEFT JOIN parents USING (child_table, market_id, link)
GROUP BY child_table, row_id, market_id, link
HAVING bool_or(accepted) IS NOT TRUE
