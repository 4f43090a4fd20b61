-- received_at is that of the earliest copy as long as files are taken in order of arrival.
SELECT saleid, netsales, salesunits, storeid, dateid, productid, min(received_at) AS received_at
FROM pos_sales
GROUP BY ALL
