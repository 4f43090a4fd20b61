SELECT saleid, dateid, sale_date, year, week FROM sales
