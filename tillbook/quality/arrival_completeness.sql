SELECT channel, greatest(received_at::DATE - week_start - 6, 0)::INT AS days_after_week, count(*) AS sale_rows,
       coalesce(sum(amount), 0)::DOUBLE AS net_sales,
       sum(count(*)) OVER (PARTITION BY channel ORDER BY days_after_week)
       / sum(count(*)) OVER (PARTITION BY channel) AS arrived_share
FROM dated_facts
GROUP BY channel, days_after_week
