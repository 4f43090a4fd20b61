SELECT channel, week_start,
       count(*) FILTER (on_time) AS on_time_rows, coalesce(sum(amount) FILTER (on_time), 0)::DOUBLE AS on_time_sales,
       count(*) FILTER (NOT on_time) AS late_rows, coalesce(sum(amount) FILTER (NOT on_time), 0)::DOUBLE AS late_sales,
       max(received_at) AS last_received_at
FROM (SELECT *, received_at < week_start + INTERVAL 8 DAY AS on_time FROM dated_facts)
GROUP BY ALL
