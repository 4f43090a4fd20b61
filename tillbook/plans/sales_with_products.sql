SELECT saleid, productid, division, gender, category FROM raw_facts
