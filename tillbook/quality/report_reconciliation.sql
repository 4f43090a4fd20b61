SELECT year, count(*) AS sale_rows, count(*) FILTER (amount IS NULL OR units IS NULL) AS unreadable_rows,
       coalesce(sum(amount), 0)::DOUBLE AS source_sales, coalesce(sum(units), 0)::BIGINT AS source_units,
       count(DISTINCT (division, gender, category, channel)) AS documents,
       if(year IS NULL, 0, source_sales) AS reported_sales, if(year IS NULL, 0, source_units) AS reported_units,
       reported_sales = source_sales AND reported_units = source_units AS balanced
FROM facts
GROUP BY year
