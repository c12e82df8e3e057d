"""Declared schemas of the input tables.

Reading with a declared schema skips inference and makes type drift an error
instead of a silent cast.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INVOICE_LINES = _schema(
    ("line_id", LongType()),
    ("dealer_code", StringType()),
    ("country", StringType()),
    ("dealer_master_country", StringType()),
    ("region", StringType()),
    ("dealer_city", StringType()),
    ("district_area", StringType()),
    ("invoice_date", DateType()),
    ("invoice_number", StringType()),
    ("customer_code", StringType()),
    ("part_number", StringType()),
    ("quantity", IntegerType()),
    ("aftersales_category", StringType()),
    ("net_amount", MONEY),
    ("sales_actual", MONEY),
    ("dealer_landing_price", MONEY),
    ("purchase_actual", MONEY),
    ("loaded_at", TimestampType()),
)

PURCHASE_ORDERS = _schema(
    ("order_line_id", LongType()),
    ("dealer_code", StringType()),
    ("order_number", StringType()),
    ("order_date", DateType()),
    ("part_number", StringType()),
    ("aftersales_category", StringType()),
    ("quantity", IntegerType()),
    ("order_value", MONEY),
)

DEALER_MONTH = _schema(
    ("dealer_code", StringType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("sales_actual_YTD", MONEY),
    ("sales_actual_MTD", MONEY),
    ("sales_target_MTD", MONEY),
    ("purchase_actual_MTD", MONEY),
    ("purchase_target_MTD", MONEY),
)

DEALER_MASTER = _schema(
    ("dealer_code", StringType()),
    ("dealer_name", StringType()),
    ("country", StringType()),
    ("region", StringType()),
    ("dealer_city", StringType()),
)

CATEGORIES = _schema(
    ("category_order", IntegerType()),
    ("aftersales_category", StringType()),
    ("column_name", StringType()),
)

VISIT_CHANGES = _schema(
    ("seq", LongType()),
    ("received_at", TimestampType()),
    ("target", StringType()),
    ("path_dealer_code", StringType()),
    ("path_visit_id", StringType()),
    ("body", StringType()),
)

CONTENT_BLOCK = StructType([StructField("type", StringType()), StructField("text", StringType())])

MODEL_REPLIES = _schema(
    ("reply_id", LongType()),
    ("dealer_code", StringType()),
    ("run_date", StringType()),
    ("stop_reason", StringType()),
    ("content", ArrayType(CONTENT_BLOCK)),
)

KPI_METADATA = _schema(("kpi_name", StringType()), ("document", StringType()))

PITCH = ArrayType(StructType([
    StructField("issue", StringType()),
    StructField("data", StringType()),
    StructField("action", StringType()),
]))
TOP_ISSUES = ArrayType(StructType([
    StructField("num", IntegerType()),
    StructField("title", StringType()),
    StructField("root_cause", StringType()),
    StructField("impact", StringType()),
]))

BRIEF_STORE = _schema(
    ("dealer_code", StringType()),
    ("run_date", StringType()),
    ("generated_at", TimestampType()),
    ("summary", StringType()),
    ("pitch", PITCH),
    ("top_issues", TOP_ISSUES),
)

PEER_BENCHMARK_FILE = _schema(
    ("country", StringType()),
    ("region", StringType()),
    ("segment", StringType()),
    ("aftersales_category", StringType()),
    ("avg_sales_per_dealer", DoubleType()),
    ("median_sales_per_dealer", DoubleType()),
    ("avg_customers_per_dealer", DoubleType()),
)

TABLES: dict[str, StructType] = {
    "invoice_lines": INVOICE_LINES,
    "purchase_orders": PURCHASE_ORDERS,
    "dealer_month": DEALER_MONTH,
    "dealer_master": DEALER_MASTER,
    "categories": CATEGORIES,
    "visit_changes": VISIT_CHANGES,
    "model_replies": MODEL_REPLIES,
    "kpi_metadata": KPI_METADATA,
    "brief_store": BRIEF_STORE,
}
