WITH good AS (
    SELECT file_id, count(*) AS lines, sum(amount) AS amount FROM typed_rows WHERE origin = 'delivered' GROUP BY file_id
),
filled AS (SELECT file_id, count(*) AS lines FROM file_lines WHERE line_number > 1 AND line <> '' GROUP BY file_id)
SELECT file_id, file_name, status,
       coalesce(array_to_string([name FOR name IN required IF name NOT IN header], ','), '') AS missing_columns,
       coalesce(good.lines, 0) AS good_lines,
       if(accepted, coalesce(filled.lines, 0) - coalesce(good.lines, 0), 0) AS bad_lines,
       coalesce(amount, 0)::DOUBLE AS net_sales
FROM file_statuses LEFT JOIN good USING (file_id) LEFT JOIN filled USING (file_id)
