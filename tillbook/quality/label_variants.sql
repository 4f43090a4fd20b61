WITH members AS (
    SELECT unnest(['division', 'gender', 'category']) AS field, unnest([division, gender, category]) AS raw_label,
           sold, amount
    FROM product_master
    LEFT JOIN (SELECT productid, count(*) AS sold, sum(amount) AS amount FROM sales GROUP BY ALL) USING (productid)
    UNION ALL
    SELECT unnest(['channel', 'country']), unnest([channel, country]), sold, amount
    FROM store_master
    LEFT JOIN (SELECT storeid, count(*) AS sold, sum(amount) AS amount FROM sales GROUP BY ALL) USING (storeid)
)
SELECT field, raw_label, upper(trim(raw_label, ' ')) AS clean_label, count(*) AS members,
       coalesce(sum(sold), 0)::BIGINT AS sale_rows, coalesce(sum(amount), 0)::DOUBLE AS net_sales
FROM members
WHERE trim(raw_label, ' ') <> ''
GROUP BY field, raw_label
QUALIFY count(*) OVER (PARTITION BY field, clean_label) > 1
