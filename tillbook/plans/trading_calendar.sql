SELECT sale_date, datekey AS dateid, count(saleid) AS sale_rows
FROM days LEFT JOIN pos_sales ON pos_sales.dateid = datekey
GROUP BY ALL
