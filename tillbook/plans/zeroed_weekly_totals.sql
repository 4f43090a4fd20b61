SELECT key, division, gender, category, channel, year, week,
       coalesce(sum(amount), 0)::DOUBLE AS weekly_sales, coalesce(sum(units), 0)::BIGINT AS weekly_units
FROM raw_facts
GROUP BY ALL
