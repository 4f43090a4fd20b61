SELECT storeid, received_at::DATE - days_back::INT AS window_start, count(*) AS sale_rows,
       count(*) FILTER (amount IS NULL OR units IS NULL) AS unreadable_rows,
       coalesce(sum(amount), 0)::DOUBLE AS net_sales
FROM (SELECT *, unnest(range(7)) AS days_back FROM sales)
GROUP BY ALL
