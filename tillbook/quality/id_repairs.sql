WITH listed AS (
    SELECT 'calendar' AS dimension, datekey AS id FROM calendar_days
    UNION ALL SELECT 'product', productid FROM product_master
    UNION ALL SELECT 'store', storeid FROM store_master
),
unmatched AS (
    SELECT dimension, id, count(*) AS sale_rows, coalesce(sum(amount), 0)::DOUBLE AS net_sales
    FROM (
        SELECT unnest(['calendar', 'product', 'store']) AS dimension, unnest([dateid, productid, storeid]) AS id, amount
        FROM sales
    )
    ANTI JOIN listed USING (dimension, id)
    GROUP BY ALL
)
SELECT unmatched.dimension, unmatched.id AS unmatched_id, min(listed.id) AS listed_id, sale_rows, net_sales
FROM unmatched
JOIN listed
  ON listed.dimension = unmatched.dimension
 AND nullif(ltrim(trim(listed.id, ' '), '0'), '') = ltrim(trim(unmatched.id, ' '), '0')
GROUP BY ALL
HAVING count(*) = 1
