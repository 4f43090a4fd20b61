WITH cells AS (
    SELECT 'pos_sales' AS table_name, column_name, value FROM pos_sales
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (saleid, netsales, salesunits, storeid, dateid, productid))
    UNION ALL SELECT 'calendar_days', * FROM calendar_days
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'product_master', * FROM product_master
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'store_master', * FROM store_master
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
text_columns AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('pos_sales', ['saleid', 'netsales', 'salesunits', 'storeid', 'dateid', 'productid']),
        ('calendar_days', ['datekey', 'datecalendarday', 'datecalendaryear', 'weeknumberofseason']),
        ('product_master', ['productid', 'division', 'gender', 'category']),
        ('store_master', ['storeid', 'channel', 'country'])
    ) AS inputs(table_name, names)
),
counted AS (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies FROM cells)
SELECT table_name, column_name, count(copies) AS row_count, count(copies) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
       count(DISTINCT value) AS distinct_count, coalesce(max(copies), 0) AS top_count,
       coalesce(max(length(value)), 0)::INT AS max_length
FROM text_columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
