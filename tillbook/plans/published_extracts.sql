SELECT uniqueKey, count(*) AS documents, coalesce(sum(weeks), 0)::BIGINT AS week_values,
       coalesce(sum(amount), 0)::DOUBLE AS net_sales, coalesce(sum(units), 0)::BIGINT AS sales_units
FROM (
    SELECT uniqueKey, division, gender, category, channel, year,
           sum(amount) FILTER (year IS NOT NULL) AS amount, sum(units) FILTER (year IS NOT NULL) AS units
    FROM facts
    GROUP BY ALL
)
LEFT JOIN (SELECT year, count(*) AS weeks FROM year_weeks GROUP BY year) USING (year)
GROUP BY uniqueKey
