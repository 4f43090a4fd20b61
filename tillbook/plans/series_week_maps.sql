SELECT division, gender, category, channel, year, sales_map AS net_sales, units_map AS sales_units FROM week_maps
