WITH weekly AS (SELECT storeid, week_start, coalesce(sum(amount), 0) AS amount FROM sales GROUP BY ALL)
SELECT country, channel, now.week_start, count(*) AS stores,
       sum(now.amount)::DOUBLE AS net_sales, sum(earlier.amount)::DOUBLE AS prior_sales,
       if(prior_sales > 0, sum(now.amount - earlier.amount) / prior_sales, NULL) AS growth
FROM weekly AS now
JOIN weekly AS earlier ON earlier.storeid = now.storeid AND earlier.week_start = now.week_start - 364
JOIN stores ON stores.storeid = now.storeid
GROUP BY country, channel, now.week_start
