WITH sold AS (SELECT * FROM sales JOIN products USING (productid) WHERE units > 0 AND year IS NOT NULL),
launches AS (
    SELECT productid, category, min(year) AS launch_year, min(week_start) AS launch_week FROM sold GROUP BY ALL
),
observed AS (
    SELECT *, launch_week + age * 7 AS week_start
    FROM (
        SELECT *, unnest(generate_series(0, ((SELECT max(week_start) FROM days) - launch_week) // 7))::INT AS age
        FROM launches
    )
)
SELECT category, launch_year, age, count(*) AS products, count(units) AS selling_products,
       coalesce(sum(units), 0)::BIGINT AS sales_units, sales_units / count(*) AS units_per_product
FROM observed
LEFT JOIN (SELECT productid, week_start, sum(units) AS units FROM sold GROUP BY ALL) USING (productid, week_start)
GROUP BY category, launch_year, age
