SELECT uniqueKey, year_label, division, gender, category, channel, year, count(*) AS sale_rows FROM facts GROUP BY ALL
