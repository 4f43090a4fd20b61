SELECT dimension, unmatched_id, count(*) AS sale_rows, coalesce(sum(amount), 0)::DOUBLE AS net_sales,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (
    SELECT 'calendar' AS dimension, dateid AS unmatched_id, * FROM sales ANTI JOIN calendar_days ON dateid = datekey
    UNION ALL SELECT 'product', productid, * FROM sales ANTI JOIN product_master USING (productid)
    UNION ALL SELECT 'store', storeid, * FROM sales ANTI JOIN store_master USING (storeid)
)
GROUP BY ALL
