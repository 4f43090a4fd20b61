WITH documents AS (SELECT DISTINCT country, division, gender, category, channel, year, year_label FROM dated_facts),
weekly AS (
    SELECT country, division, gender, category, channel, year, year_label, week,
           coalesce(sum(amount), 0) AS amount, coalesce(sum(units), 0) AS units
    FROM (SELECT * FROM dated_facts UNION ALL BY NAME SELECT * FROM documents JOIN year_weeks USING (year))
    GROUP BY ALL
)
SELECT array_to_string(
           [coalesce(part, 'UNKNOWN') FOR part IN [year_label, country, channel, division, gender, category]], '_'
       ) AS uniqueKey,
       country, division, gender, category, channel, year_label AS year,
       '[{"rowId":"Net Sales","dataRow":{' || string_agg('"W' || week || '":' || amount, ',' ORDER BY week)
       || '}},{"rowId":"Sales Units","dataRow":{'
       || string_agg('"W' || week || '":' || units || '.00', ',' ORDER BY week)
       || '}}]' AS dataRows
FROM weekly
GROUP BY country, division, gender, category, channel, weekly.year, year_label
