WITH prices AS (
    SELECT productid, channel, week_start,
           (2 * (amount::DECIMAL(30, 2) * 100)::HUGEINT + units) // (2 * units::BIGINT) AS cents,
           count(*) AS sale_rows, sum(units) AS pieces
    FROM dated_facts WHERE productid IS NOT NULL AND amount > 0 AND units > 0
    GROUP BY ALL
),
weeks AS (
    SELECT productid, channel, week_start, first(cents ORDER BY sale_rows DESC, cents DESC) AS price,
           sum(pieces) AS sold
    FROM prices GROUP BY ALL
),
judged AS (
    SELECT *, first(price) OVER (PARTITION BY productid, channel ORDER BY weeks_at_price DESC, price DESC) AS regular,
           row_number() OVER (PARTITION BY productid, channel ORDER BY week_start DESC) AS from_end
    FROM (SELECT *, count(*) OVER (PARTITION BY productid, channel, price) AS weeks_at_price FROM weeks)
),
runs AS (
    SELECT *, from_end - row_number() OVER (PARTITION BY productid, channel ORDER BY week_start DESC) AS run
    FROM judged WHERE 100 * price <= 95 * regular
)
SELECT productid, channel, min(week_start) AS first_week, max(week_start) AS last_week, count(*)::INT AS selling_weeks,
       if(run = 0, 'markdown', 'promotion') AS kind, regular / 100 AS regular_price, sum(sold)::BIGINT AS sales_units,
       sum(sold * (regular - price)) / 100 AS discount_given
FROM runs
GROUP BY productid, channel, run, regular
