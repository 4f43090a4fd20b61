SELECT saleid, storeid, channel, country FROM raw_facts
