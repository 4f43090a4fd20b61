SELECT storeid, sale_date + 1 AS first_missing, next_date - 1 AS last_missing,
       (next_date - sale_date - 1)::INT AS missing_days, channel
FROM (
    SELECT storeid, channel, sale_date, lead(sale_date) OVER (PARTITION BY storeid ORDER BY sale_date) AS next_date
    FROM sales JOIN stores USING (storeid)
    WHERE sale_date IS NOT NULL
)
WHERE missing_days >= 3
