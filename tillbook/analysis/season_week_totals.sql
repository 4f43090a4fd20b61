WITH starts AS (
    SELECT sale_date AS season_start FROM days
    WINDOW in_order AS (ORDER BY sale_date, place, datekey)
    QUALIFY row_number() OVER in_order = 1 OR season_week < lag(season_week) OVER in_order
),
seasons AS (SELECT datekey, season_start, season_week FROM days ASOF JOIN starts ON sale_date >= season_start)
SELECT division, gender, category, channel, season_start, season_week,
       coalesce(sum(amount), 0)::DOUBLE AS net_sales, coalesce(sum(units), 0)::BIGINT AS sales_units
FROM facts JOIN seasons ON dateid = datekey
GROUP BY ALL
