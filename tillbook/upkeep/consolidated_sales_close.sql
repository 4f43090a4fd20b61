WITH pooled AS (
    SELECT saleid, netsales, salesunits, storeid, dateid, productid, amount, units
    FROM typed_rows WHERE origin = 'received' OR origin = 'delivered' AND status = 'current'
),
deduplicated AS (SELECT DISTINCT * FROM pooled),
steps AS (
    SELECT 'received' AS step, * FROM pooled
    UNION ALL BY NAME SELECT 'deduplicated' AS step, * FROM deduplicated
    UNION ALL BY NAME SELECT 'final' AS step, * FROM deduplicated ANTI JOIN latest_amendments USING (saleid)
    UNION ALL BY NAME SELECT 'final' AS step, * FROM typed_rows WHERE origin = 'amended' AND amendment_id IS NOT NULL
)
SELECT division, gender, category, channel, year, week,
       coalesce(sum(amount) FILTER (step = 'received'), 0)::DOUBLE AS received_sales,
       coalesce(sum(amount) FILTER (step = 'deduplicated'), 0)::DOUBLE AS deduplicated_sales,
       coalesce(sum(amount) FILTER (step = 'final'), 0)::DOUBLE AS net_sales,
       coalesce(sum(units) FILTER (step = 'final'), 0)::BIGINT AS sales_units,
       count(*) FILTER (step = 'final') AS sale_rows
FROM steps LEFT JOIN days ON dateid = datekey
LEFT JOIN revised_products USING (productid) LEFT JOIN stores USING (storeid)
GROUP BY ALL
