WITH yearly AS (
    SELECT year, productid, sum(amount) AS sold
    FROM dated_facts
    WHERE productid IS NOT NULL
    GROUP BY ALL
    HAVING sold > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(sold) OVER best_first AS through,
           sum(sold) OVER (PARTITION BY year) AS whole
    FROM yearly
    WINDOW best_first AS (PARTITION BY year ORDER BY sold DESC, productid)
)
SELECT year, productid, sold::DOUBLE AS net_sales, place, through / whole AS cumulative_share,
       CASE WHEN (through - sold) * 100 < whole * 80 THEN 'A'
            WHEN (through - sold) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
