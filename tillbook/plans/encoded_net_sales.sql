SELECT key, division, gender, category, channel, year, net_sales_row AS record
FROM encoded_series
WHERE year IS NOT NULL
