"""Independent DuckDB reference queries that give the tests the expected results of the loads and table builds.

Each extract table must be registered as a view of the same name. The first constants are shared subqueries.
"""

PARSED_ORDERS = r"""
SELECT *,
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND order_date NOT LIKE '0000%'
         THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS order_time
FROM src_orders"""

VALID_ORDERS = f"""
SELECT order_id, customer_id, order_time AS order_date, total_amount, upper(status) AS status, last_updated
FROM ({PARSED_ORDERS})
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_time IS NOT NULL"""

VALID_ITEMS = "SELECT * FROM src_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL"

LINE_TOTAL = "(quantity::DECIMAL(20, 0) * price)"

ORDER_TOTALS = f"""
SELECT order_id, coalesce(sum({LINE_TOTAL}), 0) AS calculated_total, count(*) AS item_count,
    count(*) FILTER (quantity IS NULL OR price IS NULL) AS unpriced_items
FROM ({VALID_ITEMS})
GROUP BY order_id"""

CHECKED_ORDERS = f"""
SELECT o.*, try_cast(t.calculated_total AS DECIMAL(18, 2)) AS calculated_total,
    coalesce(o.total_amount = t.calculated_total, false) AS is_total_correct
FROM ({VALID_ORDERS}) o JOIN ({ORDER_TOTALS}) t USING (order_id)"""

ORDER_LINES = f"SELECT * FROM ({CHECKED_ORDERS}) JOIN ({VALID_ITEMS}) USING (order_id)"

WATERMARKS = """
SELECT table_name, max(watermark)::DATE AS watermark
FROM load_state
WHERE table_name IN ('orders', 'feedback') AND watermark <> '' AND load_date < DATE '2025-02-17'
GROUP BY table_name"""

JUDGED_RESPONSES = """
SELECT *, fetched_at::DATE AS part_dt,
    CASE WHEN error_text IS NOT NULL OR http_status IS NULL THEN 'no_answer'
         WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_body'
         WHEN json_type(body) NOT IN ('ARRAY', 'OBJECT') THEN 'bad_body' END AS reason
FROM product_responses"""

JSON_RECORDS = f"""
SELECT * FROM (
    SELECT response_id, part_dt, generate_subscripts(elements, 1)::INT AS record_no, unnest(elements) AS record
    FROM (
        SELECT *,
            CASE WHEN reason IS NOT NULL THEN NULL
                 WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
                 ELSE [body::JSON] END AS elements
        FROM ({JUDGED_RESPONSES})))
WHERE json_type(record) = 'OBJECT'"""

CATALOGUE_RECORDS = rf"""
SELECT response_id, record_no,
    CASE WHEN json_type(record, '$.product_id') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(record ->> 'product_id' AS BIGINT) END AS product_id,
    CASE WHEN json_type(record, '$.name') = 'VARCHAR' THEN record ->> 'name' END AS name,
    CASE WHEN json_type(record, '$.category') = 'VARCHAR' THEN record ->> 'category' END AS category,
    CASE WHEN reason IS NULL THEN try_cast(price_text AS DECIMAL(18, 2)) END AS price,
    CASE WHEN json_type(record, '$.in_stock') = 'BOOLEAN' THEN (record ->> 'in_stock') = 'true' END AS in_stock,
    reason, part_dt
FROM (
    SELECT *, record ->> 'price' AS price_text, coalesce(json_type(record, '$.price'), 'NULL') AS price_type,
        CASE WHEN price_type = 'NULL' THEN 'missing'
             WHEN price_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  AND NOT regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)') THEN 'not_numeric'
             WHEN try_cast(price_text AS DOUBLE) < 0 THEN 'negative'
             WHEN try_cast(price_text AS DECIMAL(18, 2)) IS NULL THEN 'too_large' END AS reason
    FROM ({JSON_RECORDS}))"""

CURRENT_ORDERS = """
SELECT * EXCLUDE (quantity, price) FROM stg_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY order_date DESC, part_dt DESC, product_id, customer_id, total_amount, status) = 1"""

CURRENT_LINES = """
SELECT * FROM stg_orders QUALIFY rank() OVER (PARTITION BY order_id ORDER BY order_date DESC, part_dt DESC) = 1"""

PRODUCT_SNAPSHOTS = """
SELECT * FROM stg_product WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, part_dt ORDER BY name, category, price, in_stock) = 1"""

CURRENT_PRODUCTS = f"SELECT * FROM ({PRODUCT_SNAPSHOTS}) QUALIFY part_dt = max(part_dt) OVER (PARTITION BY product_id)"

CURRENT_FEEDBACK = """
SELECT * FROM stg_feedback WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, customer_id ORDER BY part_dt DESC) = 1"""

INGEST_ORDERS = f"SELECT * EXCLUDE (last_updated), DATE '2025-02-17' AS part_dt FROM ({ORDER_LINES})"

INGEST_ORDERS_INCREMENTAL = f"""
SELECT * FROM ({INGEST_ORDERS})
WHERE coalesce(order_date::DATE > (SELECT watermark FROM ({WATERMARKS}) WHERE table_name = 'orders'), true)"""

RECONCILED_ORDERS_BY_DAY = f"""
SELECT * REPLACE (order_date::DATE AS part_dt) FROM ({INGEST_ORDERS}) WHERE is_total_correct"""

ORDERS_UPDATED_SINCE = f"""
SELECT * EXCLUDE (order_time), order_time::DATE <= DATE '2025-01-15' AS missed_by_date, DATE '2025-02-17' AS part_dt
FROM ({PARSED_ORDERS})
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND last_updated > TIMESTAMP '2025-01-15 12:00:00'"""

INGEST_PRODUCTS = f"""
SELECT product_id, name, category, price, in_stock, true AS valid_product, true AS valid_price, part_dt
FROM ({CATALOGUE_RECORDS})
WHERE reason IS NULL"""

PRODUCT_IN_ORDER_ITEMS = f"""
SELECT * REPLACE (coalesce(product_id IN (SELECT product_id FROM src_order_items), false) AS valid_product)
FROM ({INGEST_PRODUCTS})"""

LAND_CUSTOMERS = """
SELECT * REPLACE (loyalty_points::BIGINT AS loyalty_points, discount_rate::DOUBLE AS discount_rate),
    DATE '2025-02-17' AS part_dt
FROM src_customers"""

ORDER_FACT = f"""
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, o.status,
    p.name AS product_name, p.category, p.price, p.in_stock, f.rating, f.feedback_text
FROM ({CURRENT_ORDERS}) o
LEFT JOIN ({CURRENT_PRODUCTS}) p USING (product_id)
LEFT JOIN ({CURRENT_FEEDBACK}) f USING (order_id, customer_id)"""

# DuckDB resolves an ambiguous DST time with the post-transition offset; go back two hours to get the earlier offset.
ORDER_FACT_STANDARDIZED = f"""
SELECT * REPLACE (
    CASE WHEN hour(order_date) = 1
         THEN timezone('UTC', timezone('America/New_York', order_date - INTERVAL 2 HOUR)) + INTERVAL 2 HOUR
         ELSE timezone('UTC', timezone('America/New_York', order_date)) END AS order_date,
    lower(category) AS category,
    in_stock::INT AS in_stock)
FROM ({ORDER_FACT})"""

ORDER_ITEM_FACT = f"""
SELECT l.order_id, l.customer_id, l.order_date, l.status, l.product_id, l.quantity, l.price AS item_price, l.line_total,
    p.name AS product_name, p.category, p.price AS catalogue_price, p.in_stock, f.rating, f.feedback_text
FROM (SELECT *, {LINE_TOTAL} AS line_total FROM ({CURRENT_LINES})) l
LEFT JOIN ({CURRENT_PRODUCTS}) p USING (product_id)
LEFT JOIN ({CURRENT_FEEDBACK}) f USING (order_id, customer_id)"""

ORDER_FACT_REFRESH = f"""
WITH early_orders AS (SELECT * FROM stg_orders WHERE part_dt <= DATE '2024-12-24'),
    early_products AS (SELECT * FROM stg_product WHERE part_dt <= DATE '2024-12-24'),
    early_feedback AS (SELECT * FROM stg_feedback WHERE part_dt <= DATE '2024-12-24'),
    earlier AS (
        WITH stg_orders AS (FROM early_orders),
            stg_product AS (FROM early_products),
            stg_feedback AS (FROM early_feedback)
        {ORDER_FACT}),
    merged AS ({ORDER_FACT})
SELECT *,
    CASE WHEN order_id NOT IN (SELECT order_id FROM earlier) THEN 'inserted'
         WHEN order_id IN (SELECT order_id FROM (FROM merged EXCEPT FROM earlier)) THEN 'updated'
         ELSE 'unchanged' END AS change_type
FROM merged"""


def over(sql: str, **tables: str) -> str:
    """Wrap ``sql`` in CTEs that replace its input tables with the given relations."""
    return f"WITH {', '.join(f'{name} AS (FROM {relation})' for name, relation in tables.items())} FROM ({sql})"


FACT_CHANGE = """
CASE WHEN order_id NOT IN (SELECT order_id FROM earlier) THEN 'inserted'
     WHEN order_id IN (SELECT order_id FROM (FROM later EXCEPT FROM earlier)) THEN 'updated'
     ELSE 'unchanged' END AS change_type"""

CHANGED_ORDERS_TO_FACT = f"""
WITH dated AS (
        SELECT *, list_min(list_filter(
            [DATE '2025-01-15', DATE '2025-01-31', DATE '2025-02-17'], lambda d: last_updated::DATE <= d)) AS part_dt
        FROM ({ORDER_LINES})),
    batches AS (
        SELECT * EXCLUDE (last_updated, calculated_total, is_total_correct) FROM dated WHERE part_dt IS NOT NULL
        QUALIFY last_updated = max(last_updated) OVER (PARTITION BY order_id, part_dt)),
    all_orders AS (FROM batches UNION ALL FROM stg_orders ANTI JOIN batches USING (part_dt)),
    earlier AS ({ORDER_FACT}),
    later AS ({over(ORDER_FACT, stg_orders="all_orders")})
SELECT *, {FACT_CHANGE}
FROM later JOIN (SELECT order_id, part_dt FROM ({over(CURRENT_ORDERS, stg_orders="all_orders")})) USING (order_id)"""

INGEST_ORDERS_OVERLAP = f"""
WITH saved AS (SELECT max(watermark) FROM ({WATERMARKS}) WHERE table_name = 'orders'),
    batch AS (
        SELECT * EXCLUDE (calculated_total, is_total_correct) FROM ({INGEST_ORDERS})
        WHERE coalesce(order_date::DATE > (FROM saved) - 7, true)),
    all_orders AS (FROM batch UNION ALL FROM stg_orders ANTI JOIN batch USING (part_dt))
SELECT * EXCLUDE (n, first_day), coalesce(n, 0) AS batch_rows,
    CASE WHEN n IS NULL THEN 'not_read'
         WHEN order_id IN (SELECT order_id FROM stg_orders WHERE part_dt < DATE '2025-02-17') THEN 'reread'
         WHEN first_day <= (FROM saved) THEN 'late'
         ELSE 'new' END AS arrival
FROM ({over(ORDER_FACT, stg_orders="all_orders")})
LEFT JOIN (SELECT order_id, count(*) AS n, min(order_date)::DATE AS first_day FROM batch GROUP BY 1) USING (order_id)"""


def _describe_table_sql(name: str, table: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, column_name, column_no,
        replace(replace(lower(column_type), 'varchar', 'string'), 'timestamp', 'timestamp_ntz') AS data_type,
        (SELECT count(*) FROM {table}) AS row_count, (SELECT count(*) FROM {table}) - filled AS null_count
    FROM (SELECT *, (row_number() OVER ())::INT AS column_no FROM (DESCRIBE FROM {table}))
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE filled)
    USING (column_name)"""


PUBLISH_WAREHOUSE = f"""
{_describe_table_sql("orders", "stg_orders")} UNION ALL {_describe_table_sql("product", "stg_product")}
UNION ALL {_describe_table_sql("feedback", "stg_feedback")} UNION ALL {_describe_table_sql("order_fact", f"({ORDER_FACT})")}"""

PRODUCT_UPSERT = f"""
WITH earlier AS ({CURRENT_PRODUCTS}),
    merged AS (
        SELECT * EXCLUDE (is_new)
        FROM (
            SELECT *, false AS is_new FROM earlier
            UNION ALL
            SELECT * EXCLUDE (valid_product, valid_price), true FROM ({INGEST_PRODUCTS}) WHERE product_id IS NOT NULL)
        QUALIFY row_number() OVER (
            PARTITION BY product_id ORDER BY part_dt DESC, is_new DESC, name, category, price, in_stock) = 1)
SELECT m.*,
    CASE WHEN e.product_id IS NULL THEN 'inserted'
         WHEN (m.name, m.category, m.price, m.in_stock) IS DISTINCT FROM (e.name, e.category, e.price, e.in_stock)
         THEN 'updated' ELSE 'unchanged' END AS change_type
FROM merged m LEFT JOIN earlier e USING (product_id)"""

PRODUCT_HISTORY = f"""
WITH marked AS (
        SELECT *, row(name, category, price, in_stock) AS listing,
            listing IS DISTINCT FROM lag(listing) OVER (PARTITION BY product_id ORDER BY part_dt) AS is_start
        FROM ({PRODUCT_SNAPSHOTS})),
    numbered AS (
        SELECT *, sum(is_start::INT) OVER (PARTITION BY product_id ORDER BY part_dt)::INT AS version_no FROM marked)
SELECT product_id, version_no, name, category, price, in_stock, min(part_dt) AS valid_from,
    lead(min(part_dt)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to, max(part_dt) AS last_seen
FROM numbered
GROUP BY product_id, version_no, name, category, price, in_stock"""

CATALOGUE_CHANGES = f"""
WITH steps AS (
        SELECT part_dt AS load_day, lag(part_dt) OVER (ORDER BY part_dt) AS day_before
        FROM (SELECT DISTINCT part_dt FROM stg_product) QUALIFY day_before IS NOT NULL),
    snapshots AS ({PRODUCT_SNAPSHOTS}),
    earlier AS (SELECT * FROM steps JOIN snapshots ON part_dt = day_before),
    later AS (SELECT * FROM steps JOIN snapshots ON part_dt = load_day)
SELECT load_day AS part_dt, product_id,
    CASE WHEN e.part_dt IS NULL THEN 'added' WHEN l.part_dt IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',',
        CASE WHEN e.name IS DISTINCT FROM l.name THEN 'name' END,
        CASE WHEN e.category IS DISTINCT FROM l.category THEN 'category' END,
        CASE WHEN e.price IS DISTINCT FROM l.price THEN 'price' END,
        CASE WHEN e.in_stock IS DISTINCT FROM l.in_stock THEN 'in_stock' END) END AS changed_fields,
    e.price AS old_price, l.price AS new_price
FROM earlier e FULL JOIN later l USING (load_day, product_id)
WHERE changed_fields IS DISTINCT FROM ''"""

STAGING_COMPACTION = """
SELECT part_dt, count(*) AS rows_before, count(*) FILTER (place = 1) AS rows_after,
    count(DISTINCT order_id) FILTER (place = 1) AS orders_after
FROM (SELECT *, rank() OVER (PARTITION BY order_id ORDER BY order_date DESC, part_dt DESC) AS place FROM stg_orders)
GROUP BY part_dt"""

_CSV_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'


def _csv_fields(text: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({text}, '{_CSV_FIELD}(,{_CSV_FIELD})*') THEN list_transform(
        regexp_extract_all(',' || {text}, ',{_CSV_FIELD}', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END"""


def _csv_value(name: str) -> str:
    value = f"fields[list_position(header, '{name}')]"
    return f"CASE WHEN {value} NOT IN ('', 'N/A', 'NULL', 'None') THEN {value} END"


DAILY_FILES = rf"""
SELECT *, try_strptime(filename[10:19], '%Y_%m_%d')::DATE AS file_date, {_csv_fields("header_line")} AS header
FROM feedback_files
WHERE regexp_full_match(filename, 'feedback_\d{{4}}_\d\d_\d\d\.csv') AND file_date IS NOT NULL"""

PARSED_FEEDBACK = rf"""
SELECT try_cast(regexp_extract({_csv_value("order_id")}, '^\d+$') AS BIGINT) AS order_id,
    try_cast(regexp_extract({_csv_value("customer_id")}, '^\d+$') AS BIGINT) AS customer_id,
    {_csv_value("feedback_text")} AS feedback_text,
    {_csv_value("rating")} AS rating,
    {_csv_value("feedback_date")} AS feedback_date,
    filename, file_date, arrived_at, row_seq, record_text,
    CASE WHEN fields IS NULL THEN 'bad_quoting'
         WHEN len(fields) < len(header) THEN 'too_few_fields'
         WHEN len(fields) > len(header) THEN 'too_many_fields' END AS reason
FROM (SELECT *, {_csv_fields("record_text")} AS fields FROM feedback_records WHERE record_text <> '')
JOIN ({DAILY_FILES}) USING (filename)"""

CLEANED_FEEDBACK = rf"""
SELECT order_id, customer_id,
    coalesce(
        regexp_replace(r.feedback_text, '[^\pL\pN\pZ\t-\r\x1c-\x1f\x85_,.]', '', 'g'), 'No feedback provided'
    ) AS feedback_text,
    CASE WHEN regexp_full_match(r.rating, '[+-]?(\d+\.?\d*|\.\d+)') AND try_cast(r.rating AS DOUBLE) BETWEEN 1 AND 5
         THEN try_cast(r.rating AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(
            r.feedback_date, '\d{{4}}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?|\d{{4}}/\d\d?/\d\d?|\d\d?/\d\d?/\d{{4}}')
         THEN try_strptime(r.feedback_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%Y/%m/%d', '%m/%d/%Y'])::DATE
         END AS feedback_date,
    filename, file_date, arrived_at, row_seq, r.feedback_text AS raw_text
FROM ({PARSED_FEEDBACK}) r
WHERE reason IS NULL"""
