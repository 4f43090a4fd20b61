SELECT layout, report_key, count(DISTINCT (division, gender, category, channel, year)) AS series_count,
       count(*) AS sale_rows
FROM (
    SELECT 'nested' AS layout, uniqueKey AS report_key, * FROM facts
    UNION ALL BY NAME
    SELECT 'encoded' AS layout, key AS report_key, * FROM raw_facts
)
GROUP BY layout, report_key
HAVING series_count > 1
