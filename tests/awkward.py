"""A small edge-case extract. All names, addresses, numbers and corrupt records are synthetic."""

HEADER = "order_id,customer_id,feedback_text,rating,feedback_date"
MAX_PRICE = "9999999999999999.99"
MAX_ID = 2**63 - 1

ORDERS = [
    (1, 10, "2025-01-05 10:00:00", "0.30", "shipped", "2025-01-05 10:00:00"),
    (1, 10, "2025-01-05 10:00:00", "0.30", "shipped", "2025-01-05 10:00:00"),
    (1, 10, "2025-1-6 9:5:3", "0.31", " Paid ", "2025-01-20 10:00:00.000001"),
    (2, 11, "2024-12-31 23:59:59", None, None, "2025-01-15 12:00:00"),
    (2, 11, "2024-12-31 23:59:59", "5.00", "", "2025-01-15 12:00:00"),
    (3, 12, "2025-01-01 00:00:00", "0.00", "en préparation", None),
    (4, None, "2025-01-07 10:00:00", "1.00", "paid", "2025-02-01 00:00:00"),
    (None, 13, "2025-01-07 10:00:00", "1.00", "paid", "2025-02-01 00:00:00"),
    (None, None, None, None, None, None),
    (5, 13, "2025-02-30 10:00:00", "1.00", "paid", "2025-02-01 00:00:00"),
    (5, 13, "2025-01-07T10:00:00", "1.00", "paid", "2025-02-02 00:00:00"),
    (5, 13, "2025-01-07 10:00:00\n", "1.00", "paid", "2025-02-03 00:00:00"),
    (5, 13, " 2025-01-07 10:00:00", "1.00", "paid", "2025-02-03 00:00:00"),
    (5, 13, "2025-01-07 24:00:00", "1.00", "paid", "2025-02-03 00:00:00"),
    (6, 14, "2025-01-25 08:00:00", "-4.00", "returned", "2025-01-26 08:00:00"),
    (7, 14, "2025-03-09 02:30:00", MAX_PRICE, "paid", "2025-02-10 08:00:00"),
    (8, 15, "2024-12-20 08:00:00", "2.00", "paid", "2025-02-10 08:00:00"),
    (100, 10, "2024-11-03 01:30:00", "12.00", "delivered", "2025-01-02 08:00:00"),
    (101, 11, "2024-10-22 09:00:00", "7.00", "returned", "2025-01-02 08:00:00"),
    (MAX_ID, -1, "2025-02-16 23:00:00", "3.00", "paid", "2025-02-16 23:00:00"),
    (-9, 0, "2025-02-16 23:59:59", "3.00", "paid", "2025-02-16 23:59:59"),
]

ITEMS = [
    (1, 1, 1, "0.10"),
    (1, 1, 1, "0.10"),
    (1, 2, 1, "0.10"),
    (1, None, 5, "9.00"),
    (2, 2, None, "5.00"),
    (2, 3, 1, "5.00"),
    (3, 3, 2, None),
    (4, 1, 1, "1.00"),
    (5, 1, 1, "1.00"),
    (6, 4, -1, "4.00"),
    (7, 4, MAX_ID, MAX_PRICE),
    (99, 50, 0, "0.00"),
    (None, 60, 1, "1.00"),
    (None, None, None, None),
    (MAX_ID, 1, 3, "1.00"),
    (-9, 1, 1, "3.00"),
]

CUSTOMERS = [
    (
        10,
        "Test",
        "a@example.invalid",
        "555-0100",
        "North",
        2**31 - 1,
        0.1,
        True,
        "2020-01-01",
        "2025-03-09 02:30:00",
    ),
    (11, "", " A@EXAMPLE.invalid ", None, "", -1, 0.25, False, None, None),
    (12, None, "b@example.invalid", "(555) 0100", None, None, None, None, None, None),
    (
        13,
        "Zoë 测试",
        "",
        "none",
        "north",
        0,
        0.0,
        True,
        "2024-02-29",
        "2025-01-01 00:00:00.000001",
    ),
    (14, "C. Test", "", "n/a", "North", 0, 0.0, True, None, None),
    (15, "D. Test", "5550100", None, "South", 0, 0.0, True, None, None),
    *[
        (200 + n, None, None, "555-0199", "South", 1, 0.5, False, None, None)
        for n in range(21)
    ],
    *[
        (
            300 + n,
            None,
            "shared@example.invalid",
            None,
            "South",
            1,
            0.5,
            False,
            None,
            None,
        )
        for n in range(20)
    ],
]

PAYMENTS = [
    (1, 1, "0.31", "card", " Captured ", "2025-01-06 10:00:00"),
    (2, 1, "9.00", "card", "failed", "2025-01-05 10:00:00"),
    (3, 2, "2.00", None, "CAPTURED", "2024-12-31 23:59:59"),
    (4, 2, None, "card", "captured", "2025-01-01 23:59:59.000001"),
    (5, 3, "1.00", "card", "captured", None),
    (6, 6, "4.00", "card", "refunded", "2025-01-31 23:59:59.999999"),
    (7, 77, "4.00", "card", None, "2025-02-01 00:00:00"),
    (8, None, "4.00", "", "captured", "2025-01-05 10:00:00"),
    (9, 7, MAX_PRICE, "card", "captured", "2025-03-10 02:30:00"),
    (10, 7, MAX_PRICE, "card", "captured", "2025-03-09 02:29:59"),
]

PAGE_URL_PREFIX = "https://shop.invalid/products?page="
RESPONSES = [
    (1, "2025-01-06 02:00:00", f"{PAGE_URL_PREFIX}1", 503, "<html>later</html>", None),
    (
        2,
        "2025-01-06 02:00:00",
        f"{PAGE_URL_PREFIX}1",
        200,
        """[{"product_id": 1, "name": "Caf\\u00e9 cup", "category": "Kitchen", "price": 1.005, "in_stock": true},
            7, null, "{\\"price\\": 1}", [{"product_id": 9, "price": 1}], {},
            {"price": "12.5", "product_id": "2", "name": 5, "category": ["x"], "in_stock": "true"},
            {"product_id": 2.0, "price": 0, "Price": -1, "offer": {"price": -3, "name": "inner"}},
            {"product_id": 3, "price": -0.001}, {"product_id": 3, "price": "-2"},
            {"product_id": 3, "price": true}, {"product_id": 3, "price": "NaN"}, {"product_id": 3, "price": "1e2"},
            {"product_id": 3, "price": " 1"}, {"product_id": 3, "price": null}, {"product_id": 3, "price": [1]},
            {"product_id": 3, "price": "9999999999999999.995"}, {"product_id": 3, "price": 1e30},
            {"product_id": 50, "price": "9999999999999999.994", "unset": null}, {"product_id": 60, "price": 1e2}]""",
        None,
    ),
    (
        3,
        "2025-01-06 02:14:59.999999",
        f"{PAGE_URL_PREFIX}2",
        299,
        ' {"product_id": 4, "name": "", "price": 4}\n',
        None,
    ),
    (
        4,
        "2025-01-06 02:15:00",
        f"{PAGE_URL_PREFIX}2",
        200,
        '[{"product_id": 4, "price": 1}] and more',
        None,
    ),
    (5, "2025-01-06 23:59:59", f"{PAGE_URL_PREFIX}3", None, None, "timed out"),
    (6, "2025-01-07 00:00:00", f"{PAGE_URL_PREFIX}3", 200, "[]", None),
    (
        7,
        "2025-01-13 02:00:00",
        f"{PAGE_URL_PREFIX}1",
        200,
        '[{"product_id": 1, "price": 2}, {"product_id": 1, "pri',
        None,
    ),
    (
        8,
        "2025-01-13 02:01:00",
        f"{PAGE_URL_PREFIX}2",
        200,
        '{"product_id": 1, "price": 3}',
        "",
    ),
    (9, "2025-01-13 02:02:00", f"{PAGE_URL_PREFIX}3", 204, "", None),
    (10, "2025-01-13 02:03:00", f"{PAGE_URL_PREFIX}4", 200, "42", None),
    (11, "2025-01-13 02:04:00", f"{PAGE_URL_PREFIX}5", 200, None, None),
    (12, "2025-01-13 02:05:00", f"{PAGE_URL_PREFIX}6", None, "[]", None),
    (
        13,
        "2025-01-13 02:06:00",
        f"{PAGE_URL_PREFIX}7",
        300,
        '{"product_id": 1, "price": 3}',
        None,
    ),
    (14, "2025-01-13 02:07:00", f"{PAGE_URL_PREFIX}8", 200, "[],[]", None),
    (
        15,
        "2024-12-30 02:00:00",
        f"{PAGE_URL_PREFIX}1",
        200,
        '{"product_id": 2, "name": "Zed", "price": 8}',
        None,
    ),
]

FILES = [
    ("feedback_2025_01_06.csv", "2025-01-07 01:00:00", HEADER),
    ("feedback_2025_01_15.csv", "2025-01-15 23:00:00", HEADER),
    ("feedback_2025_01_19.csv", "2025-02-16 23:00:00", HEADER),
    (
        "feedback_2025_02_10.csv",
        "2025-02-10 23:59:59.999999",
        '"rating","order_id",note,feedback_text,rating',
    ),
    ("feedback_2025_02_11.csv", "2025-02-12 00:00:00", HEADER),
    ("feedback_2025_02_12.csv", "2025-02-12 10:00:00", HEADER),
    ("feedback_2025_02_18.csv", "2025-02-17 10:00:00", HEADER),
    ("feedback_2024_12_28.csv", "2025-02-17 11:00:00", HEADER),
    ("feedback_2025_02_30.csv", "2025-02-12 10:00:00", HEADER),
    ("feedback_2025_2_13.csv", "2025-02-13 10:00:00", HEADER),
    ("feedback notes [old].csv", "2025-02-13 10:00:00", HEADER),
]

_FILE_CONTENTS = {
    "feedback_2025_01_06.csv": ["3,12,fine,4,2025-01-06"],
    "feedback_2025_01_15.csv": ["3,12,better,5,1/15/2025", "3,13,not mine,1,2025/1/15"],
    "feedback_2025_01_19.csv": ["1,10,came late,2,2025-01-19"],
    "feedback_2025_02_10.csv": ["9,1,x,first but unrated,4", '"4.5",6,,"N/A",1'],
    "feedback_2025_02_11.csv": [
        "1,10,second,5,2025-02-11",
        "",
        '2,11,"one, ""two""\n\nthree\r\n",3.5,2025-2-11 1:2:3',
        '7,14,"\nstarts on a new line",0,2025-02-30',
        '8,15,12" is too long,1,2025-02-11',
        '8,15,"closed" too early,1,2025-02-11',
        "8,15,ends in a backslash\\,five,11.02.2025",
        '8,15,"never closed,1,2025-02-11',
        "100,10,It's 5/5 très bien ❤️ 好 é,1,02/11/2025",
        "too,few",
        " ",
        "1,10,too,many,fields,here",
        "#5,-3,None,5.0,NULL",
        f'{2**63},007,"",1e0,2025-02-11 25:00:00',
        ",,,,",
        f'101,11,"{"long, " * 4000}end",2,2025-02-11',
    ],
    "feedback_2025_02_18.csv": ["6,14,from the future,3,2025-02-18"],
    "feedback_2024_12_28.csv": [
        "100,10,same day as the stored row,3,2024-12-28",
        "103,12,older than the stored row,3,",
    ],
    "feedback_2025_02_30.csv": ["6,14,no such day,3,2025-02-11"],
    "feedback_2025_2_13.csv": ["6,14,stray name,3,2025-02-11"],
    "feedback_2025_02_14.csv": ["6,14,not in the listing,3,2025-02-11"],
}
RECORDS = [
    (3 * position - 10, *record)
    for position, record in enumerate(
        (name, text) for name, texts in _FILE_CONTENTS.items() for text in texts
    )
]

STAGED_ORDERS = [
    (100, 10, "2024-11-03 01:30:00", "12.00", "PAID", 2, 1, "6.00", "2024-11-03"),
    (100, 10, "2024-11-03 01:30:00", "12.00", "PAID", 5, 1, "6.00", "2024-11-03"),
    (100, 10, "2024-11-03 01:30:00", "12.00", None, 2, 1, "6.00", "2024-11-05"),
    (100, 10, "2024-11-03 01:30:00", "12.00", "DELIVERED", 2, 1, "6.00", "2024-12-26"),
    (100, 10, "2024-11-03 01:30:00", "12.00", "DELIVERED", 2, 1, "6.00", "2024-12-26"),
    (
        100,
        10,
        "2024-11-03 01:30:00",
        "12.00",
        "DELIVERED",
        1,
        None,
        "6.00",
        "2024-12-26",
    ),
    (101, 11, "2024-10-22 09:00:00", "7.00", "PAID", 1, 1, "7.00", "2024-10-22"),
    (101, 11, "2024-10-22 09:00:00", "7.00", "PAID", 1, 1, "7.00", "2024-10-22"),
    (101, 12, "2024-10-01 09:00:00", "8.00", "CANCELLED", 3, 1, "8.00", "2024-12-27"),
    (102, 12, "2024-03-10 02:30:00", None, "PAID ", 3, 2, None, "2024-10-21"),
    (102, 12, "2024-03-10 02:30:00", "-1.00", "paid", 3, -2, "0.50", "2024-10-21"),
    (103, 12, "2024-11-30 23:59:59.999999", None, "", 77, 0, "1.00", "2024-11-30"),
    (
        104,
        99,
        "2024-12-01 00:00:00",
        MAX_PRICE,
        "CANCELLED",
        4,
        10**9,
        MAX_PRICE,
        "2024-12-25",
    ),
    (105, 99, "2024-12-01 05:00:00", MAX_PRICE, "PAID", 5, 1, "1.00", "2024-12-01"),
    (105, 99, "2024-12-01 05:00:00", MAX_PRICE, "PAID", 5, 1, "1.00", "2024-12-28"),
    *[
        (
            110 + n,
            13 + n % 2,
            f"2024-12-{24 + n} 12:00:00",
            "6.00",
            "PAID",
            product,
            1,
            "2.00",
            f"2024-12-{24 + n}",
        )
        for n in range(6)
        for product in (1, 2, 3, 10 + n % 2)
    ],
]

STAGED_PRODUCTS = [
    (1, "Cup", "Kitchen", "1.00", True, "2024-10-22"),
    (1, "Cup", "Kitchen", "1.00", True, "2024-10-22"),
    (1, "Cup", " KITCHEN ", "1.50", None, "2024-11-04"),
    (1, "Cup", "Kitchen", "1.00", True, "2024-12-23"),
    (1, "Cup", "Kitchen", "2.00", False, "2024-12-30"),
    (2, None, "Toys", "1.00", True, "2024-10-22"),
    (2, "\U0001f600 kite", "Toys", "3.00", True, "2024-10-22"),
    (2, "ｋite", "Toys", "3.00", True, "2024-10-22"),
    (2, "ｋite", "Toys", "3.00", False, "2024-10-22"),
    (2, "ｋite", "Toys", "3.00", False, "2024-12-23"),
    (3, "Spade", "", "0.00", None, "2024-11-04"),
    (4, None, None, "4.00", None, "2024-12-30"),
    (5, "Lamp", "Home DÉCOR", "5.00", True, "2024-10-22"),
    (None, "Nameless", "Toys", "1.00", True, "2024-11-11"),
]

STAGED_FEEDBACK = [
    (100, 10, "good", 5.0, "2024-11-05", "feedback_2024_11_05.csv", "2024-11-05"),
    (100, 10, "", None, None, "feedback_2024_12_28.csv", "2024-12-28"),
    (101, 12, "other customer", 1.0, None, "feedback_2024_11_26.csv", "2024-11-26"),
    (
        102,
        12,
        "No feedback provided",
        None,
        None,
        "feedback_2024_11_26.csv",
        "2024-11-26",
    ),
    (
        103,
        12,
        "only unrated rows that day",
        None,
        None,
        "feedback_2024_11_27.csv",
        "2024-11-27",
    ),
    (103, 12, "later", 2.0, None, "feedback_2024_12_29.csv", "2024-12-29"),
    (None, 10, "late late", 1.0, None, "feedback_2024_11_05.csv", "2024-11-05"),
    (104, None, "late", 1.0, None, "feedback_2024_12_05.csv", "2024-12-05"),
    (555, 10, "late", 2.5, None, "feedback_2024_12_05.csv", "2024-12-05"),
    *[
        (
            110 + n,
            13 + n % 2,
            "Late,LATE_again 2déçu",
            1.0 + n / 2,
            None,
            "feedback_2024_12_31.csv",
            "2024-12-31",
        )
        for n in range(5)
    ],
]

LOAD_STATE = [
    ("orders", "2024-10-20", ""),
    ("orders", "2024-10-22", "2024-10-22"),
    ("orders", "2024-12-26", "2024-12-31"),
    ("orders", "2024-12-27", "2024-10-01"),
    ("orders", "2025-02-17", "2025-02-17"),
    ("Orders", "2025-01-01", "2025-02-01"),
    ("feedback", "2024-11-05", "2024-11-05"),
    ("feedback", "2024-11-26", ""),
    ("feedback", "2025-02-08", "2025-02-08"),
]

TABLES = {
    "src_orders": ORDERS,
    "src_order_items": ITEMS,
    "src_customers": CUSTOMERS,
    "src_payments": PAYMENTS,
    "product_responses": RESPONSES,
    "feedback_files": FILES,
    "feedback_records": RECORDS,
    "stg_orders": STAGED_ORDERS,
    "stg_product": STAGED_PRODUCTS,
    "stg_feedback": STAGED_FEEDBACK,
    "load_state": LOAD_STATE,
}
