SELECT saleid, netsales, salesunits, storeid, dateid, productid, amendment_id FROM amended_rows
