"""Schema definitions for the source systems and the warehouse."""

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"

# Order database
ORDERS = (
    f"order_id bigint, customer_id bigint, order_date string, total_amount {MONEY}, status string, "
    "last_updated timestamp_ntz"
)
ORDER_ITEMS = f"order_id bigint, product_id bigint, quantity bigint, price {MONEY}"
CUSTOMERS = (
    "customer_id bigint, full_name string, email string, phone string, sales_region string, "
    "loyalty_points int, discount_rate float, newsletter boolean, signup_date date, "
    "last_updated timestamp_ntz"
)
PAYMENTS = (
    f"payment_id bigint, order_id bigint, amount {MONEY}, pay_method string, status string, "
    "paid_at timestamp_ntz"
)

# Product service call log
RESPONSES = (
    "response_id bigint, fetched_at timestamp_ntz, url string, http_status int, body string, "
    "error_text string"
)
LOGGED_CALLS = (
    f"{RESPONSES}, page_no bigint, attempt int, succeeded boolean, is_end boolean"
)

# Feedback source: CSV columns, plus the archive's file listing and raw records
FEEDBACK_CSV_COLUMNS = (
    "order_id",
    "customer_id",
    "feedback_text",
    "rating",
    "feedback_date",
)
FEEDBACK_FILES = "filename string, arrived_at timestamp_ntz, header_line string"
FEEDBACK_RECORDS = "row_seq bigint, filename string, record_text string"

# Column groups shared by several warehouse tables
ORDER = f"order_id bigint, customer_id bigint, order_date timestamp_ntz, total_amount {MONEY}, status string"
LINE = f"product_id bigint, quantity bigint, price {MONEY}"
PRODUCT = (
    f"product_id bigint, name string, category string, price {MONEY}, in_stock boolean"
)

# Staging tables as written by the load jobs
STAGED_ORDERS = (
    f"{ORDER}, calculated_total {MONEY}, is_total_correct boolean, {LINE}, part_dt date"
)
STAGED_PRODUCTS = f"{PRODUCT}, valid_product boolean, valid_price boolean, part_dt date"
STAGED_FEEDBACK = (
    "order_id bigint, customer_id bigint, feedback_text string, rating double, feedback_date date, "
    "filename string, part_dt date"
)
LOAD_STATE = "table_name string, load_date date, watermark string"

# Staging tables without the validation columns, which fact tables and reports do not read
ORDER_HISTORY = f"{ORDER}, {LINE}, part_dt date"
PRODUCT_HISTORY = f"{PRODUCT}, part_dt date"

ORDER_FACT = (
    f"{ORDER}, product_name string, category string, price {MONEY}, in_stock boolean, rating double, "
    "feedback_text string"
)
