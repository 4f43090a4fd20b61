SELECT channel, year, week,
       (row_number() OVER best_first)::INT AS place,
       productid, division, gender, category,
       coalesce(sum(amount), 0)::DOUBLE AS net_sales, coalesce(sum(units), 0)::BIGINT AS sales_units
FROM dated_facts
WHERE productid IS NOT NULL
GROUP BY channel, year, week, productid, division, gender, category
WINDOW best_first AS (PARTITION BY channel, year, week ORDER BY coalesce(sum(amount), 0) DESC, productid)
QUALIFY place <= 10
