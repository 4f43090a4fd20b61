SELECT DISTINCT key FROM raw_facts
