SELECT dateid, productid, storeid, amount::DOUBLE AS net_sales, units AS sales_units FROM sales
