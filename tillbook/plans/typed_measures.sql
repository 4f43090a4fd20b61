SELECT saleid, netsales, amount::DOUBLE AS amount, salesunits, units FROM sales
