SELECT DISTINCT key, division, gender, category, channel, year FROM raw_facts
