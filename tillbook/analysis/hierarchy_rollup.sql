SELECT (3 - grouping(division) - grouping(gender) - grouping(category))::INT AS depth,
       grouping(channel) = 1 AS all_channels, division, gender, category, channel, year, week,
       coalesce(sum(amount), 0)::DOUBLE AS net_sales, coalesce(sum(units), 0)::BIGINT AS sales_units,
       count(DISTINCT productid) AS products
FROM dated_facts
GROUP BY year, week, ROLLUP (division, gender, category), ROLLUP (channel)
