"""Column layouts and fixed values shared by every job.

The order-line layout mirrors the landed table; the cleaned layout is what
the preparation presets produce and every summary reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed order lines, in table order.
ORDER_LINE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("ship_date", T.StringType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("shipping_cost", T.DoubleType()),
        T.StructField("order_priority", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# The four measures a usable line must carry.
MEASURES = ("sales", "quantity", "profit", "shipping_cost")

# Money columns, stored as exact decimals once cleaned.
MONEY = ("sales", "profit", "shipping_cost")
MONEY_TYPE = "decimal(18,4)"

# Text columns the cleaned table carries unchanged.
CLEAN_TEXT = (
    "order_id",
    "ship_mode",
    "segment",
    "market",
    "region",
    "country",
    "category",
    "sub_category",
)

# Cleaned analysis table, in output order.
CLEAN_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "segment",
    "market",
    "region",
    "country",
    "category",
    "sub_category",
    "sales",
    "quantity",
    "profit",
    "shipping_cost",
    "year",
    "month",
)

# Raw columns the cleaning needs from the landing table.
CLEAN_INPUT = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "segment",
    "market",
    "region",
    "country",
    "category",
    "sub_category",
    "sales",
    "quantity",
    "profit",
    "shipping_cost",
)

# Accepted date layouts, tried in this order; the first one that yields a
# real calendar date wins. Each is a Spark datetime pattern and the exact
# shape the trimmed text must have (1-2 digit day and month, 4-digit year).
DATE_FORMATS = (
    ("d-M-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("M-d-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
    ("d.M.yyyy", r"^[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}$"),
    ("d MMM yyyy", r"^[0-9]{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}$"),
    ("yyyy/M/d", r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"),
)

# Exported years that were written ten years too early, and their true year.
YEAR_MAP = {2011: 2021, 2012: 2022, 2013: 2023, 2014: 2024}

# Text tokens that CSV exports use for a missing value (besides the empty field).
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# CSV export header names and the order-line column each one fills.
CSV_HEADER = {
    "Row ID": "row_id",
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Date": "ship_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "Segment": "segment",
    "City": "city",
    "State": "state",
    "Country": "country",
    "Postal Code": "postal_code",
    "Market": "market",
    "Region": "region",
    "Product ID": "product_id",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Product Name": "product_name",
    "Sales": "sales",
    "Quantity": "quantity",
    "Discount": "discount",
    "Profit": "profit",
    "Shipping Cost": "shipping_cost",
    "Order Priority": "order_priority",
}

# Dashboard defaults: the two years the KPI cards compare.
CUR_YEAR = 2024
PREV_YEAR = 2023
