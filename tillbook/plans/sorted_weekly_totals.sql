SELECT key, division, gender, category, channel, year, week,
       sum(amount)::DOUBLE AS weekly_sales, sum(units)::BIGINT AS weekly_units
FROM raw_facts
GROUP BY ALL
