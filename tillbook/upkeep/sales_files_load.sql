SELECT file_id, line_number, saleid, amount::DOUBLE AS amount, units, storeid, dateid, productid
FROM typed_rows
WHERE origin = 'delivered' AND status = 'current'
