"""Declared schemas of the raw inputs and of the written layers.

Raw tables are always read with these schemas, never inferred, and columns
are selected by name so an export with extra or reordered columns still
loads.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 4)
MONEY_TOTAL = T.DecimalType(24, 4)
SHARE = T.DecimalType(8, 4)

# Raw product master as exported to a spreadsheet.
PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("manufacturer_name", T.StringType()),
        T.StructField("l0_category", T.StringType()),
        T.StructField("l1_category", T.StringType()),
        T.StructField("l2_category", T.StringType()),
        T.StructField("l0_category_id", T.IntegerType()),
        T.StructField("l1_category_id", T.IntegerType()),
        T.StructField("l2_category_id", T.IntegerType()),
        T.StructField("unnamed_0", T.LongType()),
    ]
)

# Raw order-line export; one row per product line of a delivered order.
ORDER_LINES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("unnamed_0_1", T.LongType()),
        T.StructField("unnamed_0", T.LongType()),
        T.StructField("date_", T.DateType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("cart_id", T.LongType()),
        T.StructField("dim_customer_key", T.LongType()),
        T.StructField("procured_quantity", T.IntegerType()),
        T.StructField("unit_selling_price", T.DecimalType(14, 2)),
        T.StructField("total_discount_amount", T.DecimalType(14, 2)),
        T.StructField("product_id", T.LongType()),
        T.StructField("total_weighted_landing_price", T.DecimalType(18, 6)),
    ]
)

# Log of requests to the lookup service.
API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("upcoming_discount", T.BooleanType()),
    ]
)

STOCK_COUNTS = T.StructType(
    [
        T.StructField("count_id", T.LongType()),
        T.StructField("count_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("units_on_hand", T.IntegerType()),
    ]
)

RAW_SCHEMAS = {
    "product_catalog": PRODUCT_CATALOG,
    "order_lines": ORDER_LINES,
    "api_requests": API_REQUESTS,
    "stock_counts": STOCK_COUNTS,
}

# Product master as a CSV file: the leftover index column comes first under
# its spreadsheet header, ids are integers and everything else is text.
PRODUCT_CSV = T.StructType(
    [T.StructField("Unnamed: 0", T.LongType())]
    + [f for f in PRODUCT_CATALOG.fields if f.name != "unnamed_0"]
)
