SELECT key, division, gender, category, channel, year::VARCHAR AS datecalendaryear, net_sales_row, sales_units_row
FROM encoded_series
