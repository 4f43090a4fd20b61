WITH mondays AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM days
),
weekly AS (
    SELECT division, gender, category, channel, week_start, coalesce(sum(amount), 0) AS amount
    FROM (
        SELECT * FROM dated_facts
        UNION ALL BY NAME
        SELECT * FROM (SELECT DISTINCT division, gender, category, channel FROM dated_facts), mondays
    )
    GROUP BY ALL
)
SELECT division, gender, category, channel, week_start, amount::DOUBLE AS net_sales,
       (amount - lag(amount) OVER timeline)::DOUBLE AS weekly_change,
       if(row_number() OVER timeline >= 4, sum(amount) OVER (timeline ROWS 3 PRECEDING) / 4, NULL) AS average_4,
       if(row_number() OVER timeline >= 13, sum(amount) OVER (timeline ROWS 12 PRECEDING) / 13, NULL) AS average_13
FROM weekly
WINDOW timeline AS (PARTITION BY division, gender, category, channel ORDER BY week_start)
