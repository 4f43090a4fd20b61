SELECT key, division, gender, category, channel, year,
       unnest(['Net Sales', 'Sales Units']) AS row_id, unnest([net_sales_row, sales_units_row]) AS record
FROM encoded_series
WHERE year IS NOT NULL
