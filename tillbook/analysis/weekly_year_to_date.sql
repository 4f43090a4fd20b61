SELECT * REPLACE (net_sales::DOUBLE AS net_sales),
       (sum(series_weeks.net_sales) OVER so_far)::DOUBLE AS ytd_sales,
       (sum(sales_units) OVER so_far)::BIGINT AS ytd_units
FROM series_weeks
WINDOW so_far AS (PARTITION BY division, gender, category, channel, year ORDER BY week)
