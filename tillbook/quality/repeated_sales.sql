SELECT saleid, count(*) AS sale_rows, count(*) FILTER (NOT surplus) AS versions,
       coalesce(sum(amount) FILTER (surplus), 0)::DOUBLE AS surplus_sales,
       coalesce(sum(units) FILTER (surplus), 0)::BIGINT AS surplus_units,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY saleid, netsales, salesunits, storeid, dateid, productid) > 1 AS surplus
    FROM sales
)
GROUP BY saleid
HAVING count(*) > 1
