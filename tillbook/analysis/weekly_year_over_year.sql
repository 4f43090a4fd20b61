WITH shared_weeks AS (SELECT * FROM year_weeks INTERSECT SELECT year + 1, week FROM year_weeks),
both_years AS (
    SELECT division, gender, category, channel, year, week, amount, units FROM dated_facts
    UNION ALL BY NAME
    SELECT division, gender, category, channel, year + 1 AS year, week, amount AS old_amount, units AS old_units
    FROM dated_facts
)
SELECT division, gender, category, channel, year, week,
       coalesce(sum(amount), 0)::DOUBLE AS net_sales, coalesce(sum(units), 0)::BIGINT AS sales_units,
       coalesce(sum(old_amount), 0)::DOUBLE AS prior_sales, coalesce(sum(old_units), 0)::BIGINT AS prior_units,
       if(prior_sales > 0, (coalesce(sum(amount), 0) - sum(old_amount)) / prior_sales, NULL) AS growth
FROM both_years JOIN shared_weeks USING (year, week)
GROUP BY division, gender, category, channel, year, week
