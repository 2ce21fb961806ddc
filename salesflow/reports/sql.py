"""Independent DuckDB reference queries that the tests use to verify the exact (non-approximate) reports."""

from salesflow.plans.sql import (
    CURRENT_FEEDBACK,
    CURRENT_LINES,
    CURRENT_ORDERS,
    CURRENT_PRODUCTS,
    LINE_TOTAL,
)

CATEGORIZED_LINES = f"""
SELECT l.*, p.name, p.in_stock, coalesce(nullif(lower(trim(p.category, ' ')), ''), 'unknown') AS category
FROM ({CURRENT_LINES}) l LEFT JOIN ({CURRENT_PRODUCTS}) p USING (product_id)"""

BASKETS = f"SELECT DISTINCT order_id, product_id FROM ({CURRENT_LINES})"

DAILY_SALES = f"""
SELECT order_date::DATE AS order_day, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(total_amount), 0) AS revenue,
    sum(revenue) OVER (ORDER BY order_day RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY date_trunc('month', order_day) ORDER BY order_day) AS revenue_month_to_date
FROM ({CURRENT_ORDERS})
GROUP BY order_day"""

CATEGORY_SALES_ROLLUP = f"""
SELECT ['month_category', 'month', 'category', 'total'][grouping(order_month, category) + 1] AS grain,
    order_month, category, count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum({LINE_TOTAL}), 0) AS revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM ({CATEGORIZED_LINES}))
GROUP BY CUBE (order_month, category)
HAVING count(*) > 0"""

REGIONAL_SALES = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, coalesce(c.sales_region, 'unknown') AS sales_region,
    count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
    count(*) FILTER (status = 'CANCELLED') AS cancelled_orders, coalesce(sum(total_amount), 0) AS revenue
FROM ({CURRENT_ORDERS}) LEFT JOIN src_customers c USING (customer_id)
GROUP BY ALL"""

TOP_PRODUCTS_BY_CATEGORY = f"""
SELECT category, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)::INT AS sales_rank,
    product_id, name AS product_name, in_stock, units, revenue
FROM (
    SELECT category, product_id, name, in_stock, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum({LINE_TOTAL}), 0) AS revenue
    FROM ({CATEGORIZED_LINES}) GROUP BY ALL)
QUALIFY sales_rank <= 10"""

ORDER_STATUS_TRANSITIONS = """
WITH loads AS (
        SELECT order_id, part_dt, coalesce(status, 'UNKNOWN') AS to_status FROM stg_orders
        QUALIFY row_number() OVER (
            PARTITION BY order_id, part_dt
            ORDER BY order_date DESC, product_id, customer_id, total_amount, status) = 1),
    moves AS (
        SELECT *, lag(to_status) OVER in_time AS from_status, part_dt - lag(part_dt) OVER in_time AS gap FROM loads
        WINDOW in_time AS (PARTITION BY order_id ORDER BY part_dt))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
    avg(gap) AS mean_days, max(gap)::INT AS max_days
FROM moves
WHERE from_status <> to_status
GROUP BY ALL"""

PAYMENT_METHOD_SUMMARY = """
SELECT paid_month, pay_method, count(*) FILTER (status IN ('captured', 'failed')) AS attempts,
    count(*) FILTER (status = 'failed') AS failures, coalesce(sum(amount) FILTER (status = 'captured'), 0) AS captured,
    coalesce(sum(amount) FILTER (status = 'refunded'), 0) AS refunded, failures / nullif(attempts, 0) AS failure_rate
FROM (
    SELECT date_trunc('month', paid_at)::DATE AS paid_month, amount, lower(trim(status, ' ')) AS status,
        coalesce(nullif(lower(trim(pay_method, ' ')), ''), 'unknown') AS pay_method
    FROM src_payments)
GROUP BY paid_month, pay_method"""

CUSTOMER_TOTALS = f"""
SELECT customer_id, max(order_date)::DATE AS last_order_day, count(*) AS order_count,
    coalesce(sum(total_amount), 0) AS revenue
FROM ({CURRENT_ORDERS})
GROUP BY customer_id"""

CUSTOMER_VALUE = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_day) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM ({CUSTOMER_TOTALS})"""

CUSTOMER_COHORT_RETENTION = f"""
WITH dated AS (
        SELECT *, date_trunc('week', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_week
        FROM ({CURRENT_ORDERS})),
    sized AS (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_week) AS cohort_size FROM dated)
SELECT cohort_week, ((order_date::DATE - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    coalesce(sum(total_amount), 0) AS revenue
FROM sized
GROUP BY cohort_week, weeks_since, cohort_size"""

DUPLICATE_CUSTOMER_GROUPS = """
WITH RECURSIVE
    contacts AS (
        SELECT * FROM (
            SELECT customer_id, 'email ' || nullif(lower(trim(email, ' ')), '') AS contact FROM src_customers
            UNION ALL
            SELECT customer_id, 'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') FROM src_customers)
        QUALIFY count(contact) OVER (PARTITION BY contact) BETWEEN 2 AND 20),
    links AS (SELECT a.customer_id AS here, b.customer_id AS there FROM contacts a JOIN contacts b USING (contact)),
    reach AS (
        SELECT customer_id, customer_id AS reached FROM src_customers
        UNION
        SELECT customer_id, there FROM reach JOIN links ON here = reached)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM ({BASKETS}))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) / a.orders AS confidence_ab, count(*) / b.orders AS confidence_ba,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 3"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE
    items AS ({BASKETS}),
    threshold AS (SELECT greatest(5, (count(DISTINCT order_id) + 4999) // 5000) AS least_orders FROM items),
    sets AS (
        SELECT [product_id] AS products, list(order_id) AS orders FROM items
        GROUP BY product_id HAVING count(*) >= (SELECT least_orders FROM threshold)
        UNION ALL
        SELECT list_append(products, product_id), list(order_id)
        FROM (SELECT products, unnest(orders) AS order_id FROM sets) JOIN items USING (order_id)
        WHERE product_id > products[-1]
        GROUP BY products, product_id HAVING count(*) >= (SELECT least_orders FROM threshold))
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size, len(orders) AS order_count
FROM sets
WHERE len(products) >= 2"""

PRODUCT_RATINGS = f"""
SELECT product_id, count(*) AS purchases, count(f.order_id) AS with_feedback,
    count(*) FILTER (rating BETWEEN 1 AND 5) AS rated, count(*) FILTER (rating BETWEEN 1 AND 2) AS low_rated,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
FROM (SELECT DISTINCT order_id, customer_id, product_id FROM ({CURRENT_LINES}))
LEFT JOIN ({CURRENT_FEEDBACK}) f USING (order_id, customer_id)
GROUP BY product_id"""

COMPLAINT_WORDS = rf"""
WITH rated AS (
    SELECT * FROM ({CURRENT_FEEDBACK}) WHERE rating BETWEEN 1 AND 5 AND feedback_text <> 'No feedback provided')
SELECT word, count(*) AS mentions, count(*) FILTER (rating <= 2) AS low_mentions, avg(rating) AS mean_rating,
    low_mentions / mentions / (SELECT nullif(avg((rating <= 2)::INT), 0) FROM rated) AS low_lift
FROM (SELECT rating, unnest(list_distinct(regexp_extract_all(lower(feedback_text), '\pL+'))) AS word FROM rated)
GROUP BY word
HAVING count(*) >= 5"""
