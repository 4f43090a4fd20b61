SELECT key, division, gender, category, channel, year, week,
       net_sales::DOUBLE AS weekly_sales, sales_units AS weekly_units
FROM raw_series_weeks
