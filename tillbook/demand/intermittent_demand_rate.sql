WITH weekly AS (
    SELECT productid, channel, week_start, sum(units) AS units
    FROM dated_facts
    WHERE productid IS NOT NULL AND units > 0
    GROUP BY ALL
),
-- Smoothing step by step gives each week this share of the final value.
weighted AS (
    SELECT *, coalesce((week_start - lag(week_start) OVER (series ORDER BY week_start)) / 7, 1) AS gap,
           if(week_start = min(week_start) OVER series, 1, 0.1)
           * pow(0.9, row_number() OVER (series ORDER BY week_start DESC) - 1) AS weight
    FROM weekly
    WINDOW series AS (PARTITION BY productid, channel)
)
SELECT productid, channel, count(*)::INT AS selling_weeks, max(week_start) AS last_week_start,
       sum(weight * units) AS demand_size, sum(weight * gap) AS demand_interval,
       demand_size / demand_interval AS weekly_rate
FROM weighted
GROUP BY productid, channel
