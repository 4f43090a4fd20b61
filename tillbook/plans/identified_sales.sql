SELECT * EXCLUDE (received_at) FROM pos_sales
WHERE dateid IS NOT NULL AND productid IS NOT NULL AND storeid IS NOT NULL
