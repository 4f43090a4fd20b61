WITH yearly AS (
    SELECT productid, year, (sum(amount) * 100)::HUGEINT AS cents, sum(units) AS pieces
    FROM dated_facts
    WHERE productid IS NOT NULL AND amount > 0 AND units > 0
    GROUP BY ALL
),
paired AS (
    SELECT *, sign(pieces - old_pieces)
              * ((2 * old_cents * abs(pieces - old_pieces) + old_pieces) // (2 * old_pieces)) AS volume
    FROM yearly
    FULL JOIN (SELECT productid, year + 1 AS year, cents AS old_cents, pieces AS old_pieces FROM yearly)
    USING (productid, year)
)
SELECT category, year, coalesce(sum(old_cents), 0) / 100 AS prior_sales, coalesce(sum(cents), 0) / 100 AS current_sales,
       coalesce(sum(volume), 0) / 100 AS volume_effect,
       coalesce(sum(cents - old_cents - volume), 0) / 100 AS price_effect,
       coalesce(sum(cents) FILTER (old_cents IS NULL), 0) / 100 AS new_effect,
       coalesce(-sum(old_cents) FILTER (cents IS NULL), 0) / 100 AS dropped_effect
FROM paired LEFT JOIN products USING (productid)
WHERE year IN (SELECT year FROM days INTERSECT SELECT year + 1 FROM days)
GROUP BY ALL
