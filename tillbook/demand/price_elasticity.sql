WITH observations AS (
    SELECT category, productid, (week_start - DATE '1970-01-05') // 7 AS t,
           ln(sum(units)) AS y, ln(median(amount::DOUBLE / units)) AS x
    FROM sales JOIN products USING (productid)
    WHERE year IS NOT NULL AND amount > 0 AND units > 0
    GROUP BY ALL
),
centred AS (
    SELECT category, productid, t - avg(t) OVER product AS t, x - avg(x) OVER product AS x, y - avg(y) OVER product AS y
    FROM observations
    WINDOW product AS (PARTITION BY productid)
),
detrended AS (
    SELECT *, x - t * coalesce(sum(x * t) OVER whole / nullif(sum(t * t) OVER whole, 0), 0) AS rest
    FROM centred
    WINDOW whole AS (PARTITION BY category)
)
SELECT category, count(DISTINCT productid) AS products, count(*) AS observations,
       if(sum(rest * rest) >= 0.000001, sum(rest * y) / sum(rest * rest), NULL) AS elasticity
FROM detrended
GROUP BY category
