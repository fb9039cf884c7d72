"""Reference shop queries in DuckDB SQL. The tests compare the Spark results against these."""

# ``cells`` has one row per data line and header field, with the value parsed as each candidate type.
_CELLS = """
WITH lines AS (
    SELECT *, nullif(regexp_extract(file_path, '^new/(orders|order_items|products)/', 1), '')
                  AS dataset,
           ends_with(file_path, '.csv') AS is_csv,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line_text, ',((?:[^",]|"[^"]*")*)', 1)] AS fields
    FROM shop_file_lines
), files AS (
    SELECT file_path, dataset, is_csv, max(modified_at) AS modified_at,
           count(line_text) > 0 AS has_text,
           count(*) FILTER (line_no > 1 AND line_text <> '') AS data_rows
    FROM lines GROUP BY ALL
), data_lines AS (
    SELECT * FROM lines WHERE line_no > 1 AND line_text <> ''
), header_fields AS (
    SELECT *, column_no = min(column_no) OVER (PARTITION BY file_path, column_name) AS counts
    FROM (
        SELECT file_path, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
        FROM lines WHERE line_no = 1 AND line_text <> ''
    )
), cells AS (
    SELECT file_path, line_no, column_no, column_name, counts,
           nullif(fields[column_no], '') AS as_text,
           try_cast(regexp_extract(as_text, '^-?[0-9]+$') AS BIGINT) AS as_integer,
           try_cast(regexp_extract(as_text, '^-?[0-9]+([.][0-9]+)?$') AS DOUBLE) AS as_number,
           try_cast(regexp_extract(
               replace(as_text, ' UTC', ''),
               '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}$'
           ) AS TIMESTAMP) AS strict_time,
           try_cast(regexp_extract(
               as_text,
               '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2}'
                   || '([.][0-9]{1,6})?( UTC|Z|[+-][0-9]{2}:[0-9]{2})?$'
           ) || if(regexp_matches(as_text, '(C|Z|[+-]..:..)$'), '', 'Z') AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC' AS lenient_time
    FROM data_lines JOIN header_fields USING (file_path)
), records AS (
    SELECT d.* EXCLUDE (fields), c.* EXCLUDE (file_path, line_no)
    FROM data_lines d LEFT JOIN (
        SELECT file_path, line_no,
               map_from_entries(list((column_name, as_text))) AS texts,
               map_from_entries(list((column_name, as_integer))) AS integers,
               map_from_entries(list((column_name, as_number))) AS numbers,
               any_value(strict_time) FILTER (column_name = 'created_at') AS strict_time,
               any_value(lenient_time) FILTER (column_name = 'created_at') AS lenient_time
        FROM cells WHERE counts GROUP BY ALL
    ) c ON d.file_path = c.file_path AND d.line_no = c.line_no
)
"""

_VALIDATION_RESULTS = f"""{_CELLS}, declared(dataset, kind, names) AS (
    VALUES ('orders', 'integer', ['order_id', 'user_id', 'num_of_item']),
           ('orders', 'text', ['status', 'created_at']),
           ('order_items', 'integer', ['id', 'order_id', 'user_id', 'product_id']),
           ('order_items', 'number', ['sale_price']),
           ('order_items', 'text', ['created_at']),
           ('products', 'integer', ['id']),
           ('products', 'number', ['cost', 'retail_price']),
           ('products', 'text', ['sku', 'category', 'name', 'department'])
), findings AS (
    SELECT file_path, dataset, data_rows, column_name, count(column_no) = 0 AS is_missing,
           count(line_no) FILTER (
               kind = 'integer' AND as_integer IS NULL
               OR kind = 'number' AND as_text IS NOT NULL AND as_number IS NULL
           ) > 0 AS is_bad
    FROM files
    JOIN (SELECT dataset, kind, unnest(names) AS column_name FROM declared) USING (dataset)
    LEFT JOIN (SELECT * FROM header_fields WHERE counts) USING (file_path, column_name)
    LEFT JOIN cells USING (file_path, column_name, column_no)
    WHERE is_csv GROUP BY ALL
), verdicts AS (
    SELECT file_path, dataset, data_rows,
           coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_missing), '')
               AS missing_columns,
           coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (is_bad), '')
               AS bad_columns,
           NOT bool_or(is_missing OR is_bad) AS admitted
    FROM findings GROUP BY ALL
), admitted_records AS (
    SELECT * FROM records WHERE file_path IN (SELECT file_path FROM verdicts WHERE admitted)
)
"""

SHOP_FILE_VERDICTS = f"{_VALIDATION_RESULTS} SELECT * FROM verdicts"

ORDER_LINES = f"""{_VALIDATION_RESULTS}
SELECT i.integers['id'] AS item_id, i.integers['order_id'] AS order_id,
       i.integers['product_id'] AS product_id, o.integers['user_id'] AS user_id_order,
       i.integers['user_id'] AS user_id_item, o.texts['status'] AS order_status,
       i.texts['status'] AS status_item, o.strict_time AS order_date,
       o.integers['num_of_item'] AS num_of_item, i.numbers['sale_price'] AS sale_price,
       p.texts['category'] AS category
FROM admitted_records i
JOIN admitted_records o ON o.dataset = 'orders' AND o.integers['order_id'] = i.integers['order_id']
JOIN admitted_records p ON p.dataset = 'products' AND p.integers['id'] = i.integers['product_id']
WHERE i.dataset = 'order_items'
"""

_DATED_LINES = f"""
SELECT * REPLACE (order_date::DATE AS order_date) FROM ({ORDER_LINES}) WHERE order_date IS NOT NULL
"""
_REVENUE = "coalesce(sum(sale_price * num_of_item), 0)"
_RETURN_RATE = """
count(DISTINCT order_id) FILTER (order_status = 'Returned') / count(DISTINCT order_id)
"""

CATEGORY_WISE_SUMMARY = f"""
SELECT order_date, category, {_REVENUE} AS daily_revenue, avg(sale_price) AS avg_order_value,
       {_RETURN_RATE} AS avg_return_rate
FROM ({_DATED_LINES}) WHERE category IS NOT NULL GROUP BY ALL
"""

DAILY_ORDER_SUMMARY = f"""
SELECT order_date, count(DISTINCT order_id) AS total_orders, {_REVENUE} AS total_revenue,
       sum(num_of_item)::BIGINT AS total_items_sold, {_RETURN_RATE} AS return_rate,
       count(DISTINCT user_id_order) AS unique_customers
FROM ({_DATED_LINES}) GROUP BY ALL
"""

RETURN_RATE_ALERTS = f"""
WITH matches AS ({_DATED_LINES})
SELECT * FROM (
    SELECT order_date, category, count(DISTINCT order_id) AS category_orders,
           {_RETURN_RATE} AS category_return_rate
    FROM matches WHERE category IS NOT NULL GROUP BY ALL
) JOIN (
    SELECT order_date, {_RETURN_RATE} AS day_return_rate FROM matches GROUP BY ALL
) USING (order_date)
WHERE category_return_rate > day_return_rate
"""

SHOP_READINESS = f"""{_VALIDATION_RESULTS}, deliveries AS (
    SELECT f.*, modified_at::DATE AS delivery_date, admitted
    FROM files f LEFT JOIN verdicts USING (file_path) WHERE f.dataset IS NOT NULL
)
SELECT delivery_date, dataset, count(file_path) AS files,
       count(*) FILTER (has_text) AS non_empty_files, count(*) FILTER (admitted) AS admitted_files,
       min(admitted_files) OVER (PARTITION BY delivery_date) > 0 AS run_allowed
FROM (
    SELECT DISTINCT delivery_date, unnest(['orders', 'order_items', 'products']) AS dataset
    FROM deliveries
) LEFT JOIN deliveries USING (delivery_date, dataset)
GROUP BY delivery_date, dataset
"""

SHOP_INFERRED_SCHEMAS = f"""{_CELLS}
SELECT file_path, column_no::INT AS column_no, column_name,
       CASE count(as_text) WHEN 0 THEN 'string'
            WHEN count(as_integer) THEN 'bigint' WHEN count(as_number) THEN 'double'
            WHEN count(*) FILTER (lower(as_text) IN ('true', 'false')) THEN 'boolean'
            WHEN count(lenient_time) THEN 'timestamp' ELSE 'string' END AS inferred_type,
       count(line_no) - count(as_text) AS empty_fields
FROM header_fields LEFT JOIN cells USING (file_path, column_no, column_name)
WHERE ends_with(file_path, '.csv') GROUP BY file_path, column_no, column_name
"""

SHOP_ORDERS_UNION = f"""{_CELLS}
SELECT file_path, line_no, texts['order_id'] AS order_id, texts['user_id'] AS user_id,
       texts['status'] AS status, texts['created_at'] AS created_at,
       texts['num_of_item'] AS num_of_item, texts['channel'] AS channel
FROM records WHERE dataset = 'orders' AND is_csv
"""

SHOP_LATEST_FILES = f"""{_CELLS}
SELECT dataset, file_path, line_no,
       texts[if(dataset = 'orders', 'order_id', 'id')] AS record_key, line_text
FROM records WHERE file_path IN (
    SELECT last(file_path ORDER BY modified_at, file_path) FROM files
    WHERE dataset IS NOT NULL GROUP BY dataset
)
"""

SHOP_ORDER_TIMES = f"""{_CELLS}
SELECT file_path, line_no, texts['created_at'] AS created_at, lenient_time, strict_time
FROM records WHERE dataset = 'orders' AND is_csv
"""

SHOP_CURRENT_ORDERS = f"""{_VALIDATION_RESULTS}
SELECT integers['order_id'] AS order_id, integers['user_id'] AS user_id, texts['status'] AS status,
       texts['created_at'] AS created_at, integers['num_of_item'] AS num_of_item, file_path
FROM admitted_records WHERE dataset = 'orders'
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY modified_at DESC, file_path DESC, line_no DESC
) = 1
"""

SHOP_CONVERTED_ITEMS = f"""{_CELLS}
SELECT file_path, line_no, integers['id'] AS id, integers['order_id'] AS order_id,
       integers['user_id'] AS user_id, integers['product_id'] AS product_id,
       numbers['sale_price'] AS sale_price,
       CASE WHEN id IS NULL THEN 'id' WHEN order_id IS NULL THEN 'order_id'
            WHEN user_id IS NULL THEN 'user_id' WHEN product_id IS NULL THEN 'product_id'
            WHEN sale_price IS NULL THEN 'sale_price' END AS rejected_for
FROM records WHERE dataset = 'order_items' AND is_csv
"""
