WITH held AS (
    SELECT sold.productid, sale_date, division, gender, category
    FROM (SELECT DISTINCT productid, sale_date FROM sales) AS sold
    JOIN product_versions AS version
      ON version.productid = sold.productid AND (valid_from IS NULL OR valid_from <= sale_date)
    QUALIFY row_number() OVER (
        PARTITION BY sold.productid, sale_date ORDER BY valid_from DESC NULLS LAST, revision_id DESC
    ) = 1
)
SELECT division, gender, category, channel, year, week,
       coalesce(sum(amount), 0)::DOUBLE AS net_sales, coalesce(sum(units), 0)::BIGINT AS sales_units
FROM sales LEFT JOIN held USING (productid, sale_date) LEFT JOIN stores USING (storeid)
WHERE year IS NOT NULL
GROUP BY ALL
