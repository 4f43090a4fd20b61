SELECT division, gender, category, channel, year, week,
       coalesce(sum(amount), 0)::DOUBLE AS weekly_sales, coalesce(sum(units), 0)::BIGINT AS weekly_units,
       count(*) AS sale_rows
FROM typed_rows LEFT JOIN days ON dateid = datekey LEFT JOIN products USING (productid) LEFT JOIN stores USING (storeid)
WHERE origin = 'amended'
GROUP BY ALL
