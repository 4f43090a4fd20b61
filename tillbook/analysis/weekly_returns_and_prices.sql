SELECT division, gender, category, channel, year, week,
       coalesce(sum(units) FILTER (units > 0), 0)::BIGINT AS sold_units,
       coalesce(sum(amount) FILTER (units > 0), 0)::DOUBLE AS gross_sales,
       coalesce(-sum(units) FILTER (units < 0), 0)::BIGINT AS returned_units,
       coalesce(-sum(amount) FILTER (units < 0), 0)::DOUBLE AS refunds,
       returned_units / nullif(sold_units, 0) AS return_rate, gross_sales / nullif(sold_units, 0) AS average_price
FROM dated_facts
WHERE amount IS NOT NULL AND units <> 0
GROUP BY division, gender, category, channel, year, week
