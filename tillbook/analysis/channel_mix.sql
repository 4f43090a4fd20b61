SELECT country, channel, year, week, amount::DOUBLE AS net_sales,
       (sum(amount) OVER (PARTITION BY country, year, week))::DOUBLE AS country_sales,
       if(country_sales > 0, net_sales / country_sales, NULL) AS sales_share
FROM (SELECT country, channel, year, week, coalesce(sum(amount), 0) AS amount FROM dated_facts GROUP BY ALL)
