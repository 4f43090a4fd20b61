SELECT division, gender, category, channel, year,
       '{"rowId":"Net Sales","dataRow":' || sales_map || '}' AS net_sales,
       '{"rowId":"Sales Units","dataRow":' || units_map || '}' AS sales_units
FROM week_maps
