WITH priced AS (
    SELECT *, abs(amount::DECIMAL(38, 2) * 100)::HUGEINT AS cents, abs(units::HUGEINT) AS pieces
    FROM sales
    WHERE productid IS NOT NULL AND sign(amount) * sign(units) = 1
),
usual AS (
    SELECT productid, cents AS usual_cents, pieces AS usual_pieces
    FROM priced
    WINDOW product AS (PARTITION BY productid)
    QUALIFY count(*) OVER product >= 10
        AND row_number() OVER (product ORDER BY cents / pieces) = ceil(count(*) OVER product / 2)
)
SELECT saleid, productid, amount::DOUBLE AS amount, units, cents / pieces / 100 AS unit_price,
       usual_cents / usual_pieces / 100 AS usual_price
FROM priced JOIN usual USING (productid)
WHERE cents * usual_pieces > 8 * usual_cents * pieces OR 8 * cents * usual_pieces < usual_cents * pieces
