SELECT saleid, netsales, salesunits, storeid, dateid, productid, received_at,
       concat_ws(',',
           if(amount IS NULL, 'bad_amount', NULL),
           if(units IS NULL, 'bad_units', NULL),
           if(sale_date IS NULL, 'unknown_date', NULL),
           if(products.productid IS NULL, 'unknown_product', NULL),
           if(stores.storeid IS NULL, 'unknown_store', NULL)
       ) AS reasons
FROM sales LEFT JOIN products USING (productid) LEFT JOIN stores USING (storeid)
WHERE reasons <> ''
