WITH dealers AS (
    SELECT *, row_number() OVER (PARTITION BY market_id, group_id ORDER BY feed_no, row_id) AS pos
    FROM clean_dealers WHERE accepted
), dealer_groups AS (
    SELECT *, row_id = max(row_id) OVER (PARTITION BY market_id, group_id) AS latest FROM group_rows
)
SELECT market_id, g.row_id AS group_row_id, d.row_id AS dealer_row_id,
    if(g.row_id IS NULL, NULL, pos) AS member_pos,
    coalesce(latest AND d.row_id IS NOT NULL, false) AS embedded,
    cell(group_name) AS group_name, dealer_name
FROM dealer_groups g FULL JOIN dealers d USING (market_id, group_id)
