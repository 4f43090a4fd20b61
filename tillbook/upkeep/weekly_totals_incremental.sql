SELECT division, gender, category, channel, year, week,
       coalesce(sum(amount), 0)::DOUBLE AS weekly_sales, coalesce(sum(units), 0)::BIGINT AS weekly_units,
       count(*) AS sale_rows, max(received_at) AS last_received_at
FROM facts
GROUP BY ALL
