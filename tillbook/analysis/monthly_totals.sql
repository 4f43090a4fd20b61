SELECT division, gender, category, channel, year, month,
       coalesce(sum(amount), 0)::DOUBLE AS net_sales, coalesce(sum(units), 0)::BIGINT AS sales_units,
       count(DISTINCT sale_date)::INT AS selling_days
FROM (
    SELECT * FROM dated_facts
    UNION ALL BY NAME
    SELECT * FROM (SELECT DISTINCT division, gender, category, channel, year FROM facts)
    JOIN (SELECT DISTINCT year, month FROM days) USING (year)
)
GROUP BY ALL
