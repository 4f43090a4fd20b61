SELECT key, to_json(struct_pack(
    key, division, gender, category, channel,
    datecalendaryear := year::VARCHAR, dataRows := [net_sales_row, sales_units_row]
))::VARCHAR AS line
FROM encoded_series
