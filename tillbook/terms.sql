-- Terms shared by the SQL definitions that lie beside the jobs (DuckDB dialect).
-- They state what a job returns as plainly as possible, with no regard for scale.
WITH RECURSIVE

calendar_numbers AS (
    SELECT datekey,
           if(regexp_full_match(datekey, whole), try_cast(datekey AS HUGEINT), NULL) AS place,
           if(regexp_full_match(datecalendarday, whole), try_cast(datecalendarday AS INT), NULL) AS d,
           if(regexp_full_match(datecalendaryear, whole), try_cast(datecalendaryear AS INT), NULL) AS y,
           if(regexp_full_match(weeknumberofseason, whole), try_cast(weeknumberofseason AS INT), NULL) AS season_week
    FROM (SELECT *, '[[:space:]]*[+-]?[0-9]+[[:space:]]*' AS whole FROM calendar_days)
),
days AS (
    SELECT datekey, place, season_week, sale_date, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
           weekofyear(sale_date)::INT AS week, date_trunc('week', sale_date)::DATE AS week_start
    FROM (
        SELECT *, try(make_date(y, m, d)) AS sale_date
        FROM (
            SELECT *, count(*) FILTER (d = 1) OVER (PARTITION BY y ORDER BY place, datekey) AS m
            FROM calendar_numbers
            WHERE place IS NOT NULL AND y BETWEEN 1 AND 9999
        )
    )
    WHERE sale_date IS NOT NULL
),
year_weeks AS (SELECT DISTINCT year, week FROM days),

-- Delivered files, line by line. fields is null for a line that is not well-formed.
file_lines AS (
    SELECT file_id, line_number::INT AS line_number, line,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
               if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] END AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM (
            SELECT file_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
            FROM sales_files
        )
    )
),
file_headers AS (
    SELECT *, list_sort([name FOR name IN header IF name IN required]) = required AS accepted
    FROM (
        SELECT file_id, file_name, received_at, coalesce([lower(name) FOR name IN fields], []) AS header,
               ['dateid', 'netsales', 'productid', 'saleid', 'salesunits', 'storeid'] AS required
        FROM sales_files JOIN file_lines USING (file_id)
        WHERE line_number = 1
    )
),
file_statuses AS (
    SELECT *, CASE
        WHEN NOT accepted THEN 'rejected'
        WHEN row_number() OVER (PARTITION BY file_name, accepted ORDER BY received_at DESC, file_id DESC) = 1
        THEN 'current' ELSE 'superseded' END AS status
    FROM file_headers
),
good_lines AS (
    SELECT file_id, line_number, status,
           nullif(fields[list_position(header, 'saleid')], '') AS saleid,
           nullif(fields[list_position(header, 'netsales')], '') AS netsales,
           nullif(fields[list_position(header, 'salesunits')], '') AS salesunits,
           nullif(fields[list_position(header, 'storeid')], '') AS storeid,
           nullif(fields[list_position(header, 'dateid')], '') AS dateid,
           nullif(fields[list_position(header, 'productid')], '') AS productid
    FROM file_lines JOIN file_statuses USING (file_id)
    WHERE accepted AND line_number > 1 AND len(fields) = len(header)
),

latest_amendments AS (
    SELECT * FROM sale_amendments
    QUALIFY row_number() OVER (PARTITION BY saleid ORDER BY issued_at DESC, amendment_id DESC) = 1
),
amended_rows AS (
    SELECT * FROM pos_sales ANTI JOIN latest_amendments USING (saleid)
    UNION ALL BY NAME
    SELECT * FROM latest_amendments WHERE NOT voided
),

-- Amount and units are read alike wherever a sale comes from.
typed_rows AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(
                    netsales, '[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*')
                THEN try_cast(netsales AS DECIMAL(18, 2)) END AS amount,
           CASE WHEN regexp_full_match(salesunits, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
                THEN try_cast(salesunits AS INT) END AS units
    FROM (
        SELECT 'received' AS origin, * FROM pos_sales
        UNION ALL BY NAME SELECT 'amended' AS origin, * FROM amended_rows
        UNION ALL BY NAME SELECT 'delivered' AS origin, * FROM good_lines
    )
),
sales AS (
    SELECT saleid, netsales, salesunits, storeid, dateid, productid, received_at, amount, units,
           sale_date, year, month, week, week_start
    FROM typed_rows LEFT JOIN days ON dateid = datekey
    WHERE origin = 'received'
),

products AS (
    SELECT productid, nullif(upper(trim(COLUMNS('division|gender|category'), ' ')), '') AS '\0' FROM product_master
),
stores AS (SELECT storeid, nullif(upper(trim(COLUMNS('channel|country'), ' ')), '') AS '\0' FROM store_master),
raw_products AS (SELECT productid, nullif(COLUMNS('division|gender|category'), '') AS '\0' FROM product_master),
raw_stores AS (SELECT storeid, nullif(COLUMNS('channel|country'), '') AS '\0' FROM store_master),
revisions AS (
    SELECT productid, valid_from, revision_id, nullif(upper(trim(COLUMNS('division|gender|category'), ' ')), '') AS '\0'
    FROM product_revisions
),
product_versions AS (SELECT * FROM products UNION ALL BY NAME SELECT * FROM revisions),
revised_products AS (
    SELECT * FROM product_versions
    QUALIFY row_number() OVER (PARTITION BY productid ORDER BY valid_from DESC NULLS LAST, revision_id DESC) = 1
),

-- Every sale with its clean labels, or its labels as stored, and the matching report key.
facts AS (
    SELECT *, 'RY' || lpad((year % 100)::VARCHAR, 2, '0') AS year_label,
           array_to_string(
               [coalesce(part, 'UNKNOWN') FOR part IN [year_label, channel, division, gender, category]], '_'
           ) AS uniqueKey
    FROM sales LEFT JOIN products USING (productid) LEFT JOIN stores USING (storeid)
),
dated_facts AS (SELECT * FROM facts WHERE year IS NOT NULL),
raw_facts AS (
    SELECT *, concat_ws('_', division, gender, category, channel, year) AS key
    FROM sales LEFT JOIN raw_products USING (productid) LEFT JOIN raw_stores USING (storeid)
),

-- Every week of every dated series, with zero where nothing sold.
series_weeks AS (
    SELECT division, gender, category, channel, year, week,
           coalesce(sum(amount), 0) AS net_sales, coalesce(sum(units), 0)::BIGINT AS sales_units
    FROM (
        SELECT * FROM dated_facts
        UNION ALL BY NAME
        SELECT * FROM (SELECT DISTINCT division, gender, category, channel, year FROM facts)
        JOIN year_weeks USING (year)
    )
    GROUP BY ALL
),
raw_series_weeks AS (
    SELECT key, division, gender, category, channel, year, week, count(saleid) AS sale_rows,
           coalesce(sum(amount), 0) AS net_sales, coalesce(sum(units), 0)::BIGINT AS sales_units
    FROM (
        SELECT * FROM raw_facts WHERE year IS NOT NULL
        UNION ALL BY NAME
        SELECT * FROM (SELECT DISTINCT key, division, gender, category, channel, year FROM raw_facts)
        JOIN year_weeks USING (year)
    )
    GROUP BY ALL
),

week_maps AS (
    SELECT division, gender, category, channel, year,
           '{' || string_agg('"W' || week || '":' || net_sales, ',' ORDER BY week) || '}' AS sales_map,
           '{' || string_agg('"W' || week || '":' || sales_units || '.00', ',' ORDER BY week) || '}' AS units_map
    FROM series_weeks
    GROUP BY ALL
),
nested_documents AS (
    SELECT any_value(uniqueKey) AS uniqueKey, division, gender, category, channel, any_value(year_label) AS year,
           '[{"rowId":"Net Sales","dataRow":' || coalesce(any_value(sales_map), 'null')
           || '},{"rowId":"Sales Units","dataRow":' || coalesce(any_value(units_map), 'null') || '}]' AS dataRows
    FROM (SELECT * FROM facts UNION ALL BY NAME SELECT * FROM week_maps) AS parts
    GROUP BY division, gender, category, channel, parts.year
),
encoded_series AS (
    SELECT key, division, gender, category, channel, year,
           '{"rowId":"Net Sales","dataRow":'
           || coalesce('"{' || string_agg('\"W' || week || '\":' || net_sales, ',' ORDER BY week) || '}"', 'null')
           || '}' AS net_sales_row,
           '{"rowId":"Sales Units","dataRow":'
           || coalesce('"{' || string_agg('\"W' || week || '\":' || sales_units || '.00', ',' ORDER BY week)
                       || '}"', 'null')
           || '}' AS sales_units_row
    FROM (SELECT * FROM raw_series_weeks UNION ALL BY NAME SELECT * FROM raw_facts WHERE year IS NULL)
    GROUP BY ALL
)
