WITH ranked AS (
    SELECT storeid, year, country, channel, coalesce(sum(amount), 0)::DOUBLE AS net_sales,
           (count(*) OVER peer_group)::INT AS peers,
           (rank() OVER (peer_group ORDER BY coalesce(sum(amount), 0) DESC))::INT AS place
    FROM (SELECT * FROM stores, (SELECT DISTINCT year FROM days)) LEFT JOIN sales USING (storeid, year)
    GROUP BY storeid, year, country, channel
    WINDOW peer_group AS (PARTITION BY country, channel, year)
)
SELECT * FROM ranked
LEFT JOIN (SELECT storeid, year + 1 AS year, place AS prior_place FROM ranked) USING (storeid, year)
