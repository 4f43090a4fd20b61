SELECT layout, division, gender, category, channel, year, week, net_sales::DOUBLE AS net_sales, sales_units
FROM (
    SELECT 'nested' AS layout, * FROM series_weeks
    UNION ALL BY NAME
    SELECT 'encoded' AS layout, * FROM raw_series_weeks
)
