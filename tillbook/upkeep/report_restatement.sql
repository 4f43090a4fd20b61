WITH both_sides AS (
    SELECT division, gender, category, channel, year, week, amount AS old_amount, units AS old_pieces FROM dated_facts
    UNION ALL BY NAME
    SELECT division, gender, category, channel, year, week, amount AS new_amount, units AS new_pieces
    FROM typed_rows JOIN days ON dateid = datekey
    LEFT JOIN revised_products USING (productid) LEFT JOIN stores USING (storeid)
    WHERE origin = 'amended'
),
compared AS (
    SELECT division, gender, category, channel, year, week,
           coalesce(sum(old_amount), 0) AS old_sales, coalesce(sum(new_amount), 0) AS new_sales,
           coalesce(sum(old_pieces), 0)::BIGINT AS old_units, coalesce(sum(new_pieces), 0)::BIGINT AS new_units
    FROM both_sides
    GROUP BY ALL
)
SELECT * REPLACE (old_sales::DOUBLE AS old_sales, new_sales::DOUBLE AS new_sales)
FROM compared
WHERE compared.old_sales <> compared.new_sales OR old_units <> new_units
