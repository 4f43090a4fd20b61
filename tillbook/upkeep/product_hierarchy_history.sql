WITH daily AS (
    SELECT *, [division, gender, category] AS labels FROM product_versions
    QUALIFY row_number() OVER (PARTITION BY productid, valid_from ORDER BY revision_id DESC) = 1
),
changes AS (
    SELECT * FROM daily
    QUALIFY labels IS DISTINCT FROM lag(labels) OVER (PARTITION BY productid ORDER BY valid_from NULLS FIRST)
)
SELECT productid, (row_number() OVER timeline)::INT AS version, division, gender, category,
       valid_from, lead(valid_from) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY productid ORDER BY valid_from NULLS FIRST)
