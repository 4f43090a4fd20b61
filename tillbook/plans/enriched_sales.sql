SELECT saleid, storeid, productid, amount::DOUBLE AS amount, units, sale_date, year, week,
       division, gender, category, channel, country, key,
       array_to_string([
           coalesce(nullif(upper(trim(part, ' ')), ''), 'UNKNOWN')
           FOR part IN ['RY' || lpad((year % 100)::VARCHAR, 2, '0'), channel, division, gender, category]
       ], '_') AS uniqueKey
FROM raw_facts
