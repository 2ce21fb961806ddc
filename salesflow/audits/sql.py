"""Independent DuckDB reference queries that give the expected audit results in tests."""

from salesflow.plans.sql import (
    CATALOGUE_RECORDS,
    CLEANED_FEEDBACK,
    CURRENT_FEEDBACK,
    CURRENT_LINES,
    CURRENT_ORDERS,
    DAILY_FILES,
    JSON_RECORDS,
    JUDGED_RESPONSES,
    LINE_TOTAL,
    ORDER_TOTALS,
    PARSED_FEEDBACK,
    PARSED_ORDERS,
    PRODUCT_SNAPSHOTS,
    VALID_ITEMS,
    VALID_ORDERS,
    WATERMARKS,
)

ORDER_REJECTS = f"""
SELECT * FROM (
    SELECT * EXCLUDE (order_time),
        CASE WHEN order_id IS NULL THEN 'missing_order_id'
             WHEN customer_id IS NULL THEN 'missing_customer_id'
             WHEN order_time IS NULL THEN 'bad_order_date'
             WHEN order_id NOT IN (SELECT order_id FROM ({VALID_ITEMS})) THEN 'no_items' END AS reason
    FROM ({PARSED_ORDERS}))
WHERE reason IS NOT NULL"""

ORDER_ITEM_REJECTS = f"""
SELECT * FROM (
    SELECT *,
        CASE WHEN order_id IS NULL THEN 'missing_order_id'
             WHEN product_id IS NULL THEN 'missing_product_id'
             WHEN order_id NOT IN (SELECT order_id FROM src_orders WHERE order_id IS NOT NULL) THEN 'unknown_order'
             WHEN order_id NOT IN (SELECT order_id FROM ({VALID_ORDERS})) THEN 'rejected_order' END AS reason
    FROM src_order_items)
WHERE reason IS NOT NULL"""

ORDER_TOTAL_MISMATCHES = f"""
SELECT DISTINCT order_id, total_amount, calculated_total, total_amount - calculated_total AS difference,
    item_count, unpriced_items
FROM ({VALID_ORDERS}) JOIN ({ORDER_TOTALS}) USING (order_id)
WHERE total_amount IS DISTINCT FROM calculated_total"""

PAYMENT_RECONCILIATION = """
WITH orders AS (
        SELECT * FROM src_orders WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC NULLS LAST, total_amount) = 1),
    sums AS (
        SELECT order_id, total_amount, count(o.order_id) > 0 AS is_known,
            coalesce(sum(amount) FILTER (lower(trim(p.status, ' ')) = 'captured'), 0) AS captured,
            coalesce(sum(amount) FILTER (lower(trim(p.status, ' ')) = 'refunded'), 0) AS refunded
        FROM orders o FULL JOIN src_payments p USING (order_id)
        WHERE order_id IS NOT NULL
        GROUP BY ALL)
SELECT * EXCLUDE (is_known),
    CASE WHEN NOT is_known THEN 'unknown_order'
         WHEN total_amount IS NULL THEN 'no_total'
         WHEN refunded <> 0 THEN 'refunded'
         WHEN captured = total_amount THEN 'settled'
         WHEN captured = 0 THEN 'unpaid'
         WHEN captured < total_amount THEN 'underpaid'
         ELSE 'overpaid' END AS finding
FROM sums"""

NEWEST_SOURCE_ORDERS = f"""
SELECT * FROM ({VALID_ORDERS})
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY last_updated DESC NULLS LAST, customer_id, order_date, total_amount, status) = 1"""

SOURCE_WAREHOUSE_DIFF = f"""
SELECT order_id, s.order_date, s.status AS source_status, w.status AS staged_status,
    CASE WHEN w.order_id IS NULL AND s.order_date::DATE <= (SELECT max(order_date)::DATE FROM stg_orders) THEN 'missed'
         WHEN w.order_id IS NULL THEN 'new'
         WHEN (s.customer_id, s.order_date, s.total_amount, s.status)
              IS DISTINCT FROM (w.customer_id, w.order_date, w.total_amount, w.status) THEN 'changed'
         ELSE 'same' END AS finding
FROM ({NEWEST_SOURCE_ORDERS}) s LEFT JOIN ({CURRENT_ORDERS}) w USING (order_id)"""

SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count,
    ((SELECT count(*) FROM {table}) - coalesce(sum(n), 0))::BIGINT AS null_count,
    count(n) AS distinct_count, coalesce(max(n), 0) AS top_count
FROM (DESCRIBE {table})
LEFT JOIN (
    SELECT name AS column_name, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*))
    GROUP BY name, value) USING (column_name)
GROUP BY column_name"""
    for table in ("src_orders", "src_order_items", "src_customers", "src_payments")
)

API_FAILURES = f"""
WITH calls AS ({JUDGED_RESPONSES})
SELECT response_id, fetched_at, url, http_status, error_text, reason,
    EXISTS (
        SELECT 1 FROM calls later
        WHERE later.reason IS NULL AND later.url = failed.url AND later.part_dt = failed.part_dt
            AND (later.fetched_at, later.response_id) > (failed.fetched_at, failed.response_id)) AS recovered
FROM calls failed
WHERE reason IS NOT NULL"""

PRODUCT_REJECTS = f"""
SELECT response_id, record_no, product_id, reason, part_dt FROM ({CATALOGUE_RECORDS}) WHERE reason IS NOT NULL"""

INFER_CATALOGUE_SCHEMA = f"""
SELECT part_dt, field.key AS field_name, count(*) AS record_count, count(*) FILTER (field.type = 'NULL') AS null_count,
    CASE WHEN null_count = record_count THEN 'STRING'
         WHEN bool_and(field.type IN ('NULL', 'BIGINT', 'UBIGINT')) THEN 'INTEGER'
         WHEN bool_and(field.type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'FLOAT'
         WHEN bool_and(field.type IN ('NULL', 'BOOLEAN')) THEN 'BOOLEAN'
         ELSE 'STRING' END AS warehouse_type,
    field.key IN ('product_id', 'name', 'category', 'price', 'in_stock') AS is_declared
FROM ({JSON_RECORDS}) records, LATERAL json_each(records.record) field
GROUP BY part_dt, field.key"""

STALE_PRODUCTS = f"""
SELECT product_id, CASE WHEN last_listed IS NULL THEN 'never_listed' ELSE 'stale' END AS finding, last_listed,
    count(*) AS line_count, coalesce(sum({LINE_TOTAL}), 0) AS revenue, max(order_date) AS last_ordered
FROM ({CURRENT_LINES})
LEFT JOIN (SELECT product_id, max(part_dt) AS last_listed FROM stg_product GROUP BY product_id) USING (product_id)
WHERE last_listed IS NULL OR last_listed < (SELECT max(part_dt) FROM stg_product)
GROUP BY product_id, last_listed"""

PRICE_AT_ORDER_TIME = f"""
SELECT l.order_id, l.product_id, l.order_date, l.quantity, l.price AS item_price,
    p.part_dt AS catalogue_dt, p.price AS catalogue_price, p.in_stock, l.price::DECIMAL(38, 2) - p.price AS price_gap
FROM ({CURRENT_LINES}) l
ASOF LEFT JOIN ({PRODUCT_SNAPSHOTS}) p ON l.product_id = p.product_id AND l.order_date::DATE >= p.part_dt"""

CORRUPT_CSV_RECORDS = f"SELECT filename, record_text, reason FROM ({PARSED_FEEDBACK}) WHERE reason IS NOT NULL"

FEEDBACK_FILE_GAPS = f"""
WITH owed AS (
    SELECT unnest(generate_series(
        coalesce((SELECT watermark + 1 FROM ({WATERMARKS}) WHERE table_name = 'feedback'), DATE '2025-02-10'),
        DATE '2025-02-17', INTERVAL 1 DAY))::DATE AS file_date)
SELECT file_date, strftime(file_date, 'feedback_%Y_%m_%d.csv') AS filename,
    file_date >= DATE '2025-02-10' AS in_lookback,
    CASE WHEN arrived_at IS NULL THEN 'missing'
         WHEN arrived_at::DATE > file_date THEN 'late' ELSE 'on_time' END AS file_state,
    arrived_at,
    (SELECT count(*) FROM feedback_records r WHERE r.filename = f.filename AND record_text <> '') AS record_count
FROM owed LEFT JOIN feedback_files f ON f.filename = strftime(file_date, 'feedback_%Y_%m_%d.csv')"""

FEEDBACK_QUALITY_REPORT = f"""
WITH records AS (
        SELECT filename, count(*) AS record_count, count(reason) AS corrupt FROM ({PARSED_FEEDBACK}) GROUP BY filename),
    flaws AS (
        SELECT filename, count(*) - count(DISTINCT [order_id]) AS duplicates,
            count(*) FILTER (order_id IS NULL OR customer_id IS NULL) AS missing_ids,
            count(*) - count(rating) AS bad_ratings,
            count(*) - count(feedback_date) AS bad_dates,
            count(*) - count(raw_text) AS missing_texts,
            count(*) FILTER (raw_text <> feedback_text) AS altered_texts
        FROM ({CLEANED_FEEDBACK}) GROUP BY filename)
SELECT filename, coalesce(COLUMNS(* EXCLUDE (filename)), 0)
FROM (SELECT filename FROM ({DAILY_FILES})) LEFT JOIN records USING (filename) LEFT JOIN flaws USING (filename)"""

UNMATCHED_FEEDBACK = f"""
SELECT f.order_id, f.customer_id, f.filename, f.part_dt,
    CASE WHEN f.order_id IS NULL OR f.customer_id IS NULL THEN 'missing_id'
         WHEN o.order_id IS NULL THEN 'unknown_order' ELSE 'other_customer' END AS reason,
    o.customer_id AS order_customer_id
FROM stg_feedback f LEFT JOIN ({CURRENT_ORDERS}) o USING (order_id)
WHERE (f.customer_id = o.customer_id) IS NOT TRUE"""

STAGED_LOADS = """
SELECT 'orders' AS table_name, part_dt AS load_date, count(*) AS n, max(order_date)::DATE AS expected_watermark
FROM stg_orders GROUP BY part_dt
UNION ALL
SELECT 'feedback', part_dt, count(*), part_dt FROM stg_feedback GROUP BY part_dt"""

WATERMARK_AUDIT = f"""
SELECT table_name, load_date, coalesce(n, 0) AS staged_rows, expected_watermark, watermark AS saved_watermark,
    CASE WHEN n IS NULL THEN 'no_data'
         WHEN watermark IS NULL THEN 'not_saved'
         WHEN watermark <> expected_watermark::VARCHAR THEN 'wrong' ELSE 'ok' END AS finding
FROM ({STAGED_LOADS}) FULL JOIN load_state USING (table_name, load_date)
WHERE table_name IN ('orders', 'feedback')"""

LOAD_VOLUME_ALERTS = f"""
WITH loads AS ({STAGED_LOADS}),
    calendar AS (
        SELECT table_name, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
        FROM loads GROUP BY table_name),
    days AS (
        SELECT table_name, load_date, coalesce(n, 0) AS row_count,
            CASE WHEN count(*) OVER week = 7 THEN median(coalesce(n, 0)) OVER week END::BIGINT AS baseline
        FROM calendar LEFT JOIN loads USING (table_name, load_date)
        WINDOW week AS (PARTITION BY table_name ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *,
    CASE WHEN row_count = 0 THEN 'missing'
         WHEN 2 * row_count < baseline THEN 'low'
         WHEN 2 * row_count > 3 * baseline THEN 'high' ELSE 'ok' END AS alert
FROM days"""

ORDER_FACT_COVERAGE = f"""
SELECT order_date::DATE AS order_day, count(*) AS order_count,
    count(*) FILTER (product_id IN (SELECT product_id FROM stg_product)) AS with_product,
    count(f.order_id) AS with_feedback, count(f.rating) AS with_rating,
    count(*) FILTER (first_load > order_date::DATE) AS loaded_late
FROM ({CURRENT_ORDERS})
JOIN (SELECT order_id, min(part_dt) AS first_load FROM stg_orders GROUP BY order_id) USING (order_id)
LEFT JOIN ({CURRENT_FEEDBACK}) f USING (order_id, customer_id)
GROUP BY order_day"""

LOAD_CONTROL_TOTALS = f"""
WITH counts AS (
    SELECT 'orders' AS source, reason, count(*) AS n FROM ({ORDER_REJECTS}) GROUP BY reason
    UNION ALL SELECT 'orders', NULL, count(*) FROM ({VALID_ORDERS}) SEMI JOIN ({VALID_ITEMS}) USING (order_id)
    UNION ALL SELECT 'order_items', reason, count(*) FROM ({ORDER_ITEM_REJECTS}) GROUP BY reason
    UNION ALL SELECT 'order_items', NULL, count(*) FROM ({VALID_ITEMS}) SEMI JOIN ({VALID_ORDERS}) USING (order_id)
    UNION ALL SELECT 'product_calls', reason, count(*) FROM ({JUDGED_RESPONSES}) GROUP BY reason
    UNION ALL SELECT 'products', reason, count(*) FROM ({CATALOGUE_RECORDS}) GROUP BY reason
    UNION ALL SELECT 'feedback', reason, count(*) FROM ({PARSED_FEEDBACK}) GROUP BY reason
    UNION ALL SELECT 'feedback', 'unlisted_file', count(*)
        FROM feedback_records ANTI JOIN feedback_files USING (filename)
    UNION ALL SELECT 'feedback', 'stray_file', count(*)
        FROM feedback_records SEMI JOIN feedback_files USING (filename) ANTI JOIN ({DAILY_FILES}) USING (filename)
    UNION ALL SELECT 'feedback', 'empty_record', count(*)
        FROM feedback_records SEMI JOIN ({DAILY_FILES}) USING (filename) WHERE record_text = '')
SELECT source, coalesce(reason, 'accepted') AS outcome, n AS row_count, n / sum(n) OVER (PARTITION BY source) AS share
FROM counts
WHERE n > 0"""

ORDER_LOAD_LAG = f"""
WITH lags AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, (first_load - order_date::DATE)::INT AS lag_days
    FROM (SELECT order_id, part_dt AS first_load, max(order_date) AS order_date FROM stg_orders GROUP BY ALL)
    JOIN (SELECT order_id, min(part_dt) AS first_load FROM stg_orders GROUP BY order_id) USING (order_id, first_load))
SELECT DISTINCT *, count(*) OVER (PARTITION BY order_month, lag_days) AS order_count,
    cume_dist() OVER (PARTITION BY order_month ORDER BY lag_days) AS share_loaded
FROM lags"""
