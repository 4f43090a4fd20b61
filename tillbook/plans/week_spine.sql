SELECT key, division, gender, category, channel, year, week, sale_rows FROM raw_series_weeks
