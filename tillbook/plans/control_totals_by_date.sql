SELECT sale_date, count(*) AS sale_rows,
       coalesce(sum(amount), 0)::DOUBLE AS net_sales, coalesce(sum(units), 0)::BIGINT AS sales_units
FROM sales
GROUP BY ALL
