WITH RECURSIVE weekly AS (
    SELECT productid, week_start, sum(units) AS units
    FROM dated_facts
    WHERE productid IS NOT NULL AND units > 0
    GROUP BY ALL
),
-- The weeks that are left after each step that removed something.
remaining AS (
    SELECT productid, units, 0 AS step FROM weekly
    UNION ALL
    SELECT productid, units, step + 1
    FROM (
        SELECT *, count(*) OVER product * units - sum(units) OVER product AS excess,
               count(*) OVER product * sum(units * units) OVER product
               - sum(units) OVER product * sum(units) OVER product AS spread,
               excess > 0 AND 4 * excess * excess > 25 * spread AS peak
        FROM remaining
        WINDOW product AS (PARTITION BY productid)
    )
    QUALIFY NOT peak AND bool_or(peak) OVER (PARTITION BY productid)
),
steps AS (SELECT productid, step, count(*) AS kept, sum(units) AS units FROM remaining GROUP BY ALL)
SELECT productid, max(kept)::INT AS weeks, (max(kept) - min(kept))::INT AS peak_weeks, max(step) AS rounds,
       min(units) / min(kept) AS baseline_units, max(units) - min(units) - peak_weeks * baseline_units AS uplift_units
FROM steps
GROUP BY productid
