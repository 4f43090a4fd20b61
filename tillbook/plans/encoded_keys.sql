SELECT key, division, gender, category, channel, year, count(*) AS sale_rows FROM raw_facts GROUP BY ALL
