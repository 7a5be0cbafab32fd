SELECT row_id, coalesce(end_date, start_date) AS until_text, remark IS NOT NULL AS has_remark,
    coalesce(strftime(cell_time(start_date), '%d/%m/%Y'), remark) AS caption
FROM clean_hours
