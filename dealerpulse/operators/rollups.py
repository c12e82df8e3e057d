"""Shared rollups over invoice lines.

These are the fact-scale aggregations most KPIs start from.  Each reads only
the columns it needs, de-duplicates re-sent copies after any date filter, and
relies on partial (map-side) aggregation, so a dealer holding a large share of
the lines never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerpulse.functions.exprs import amount, money, purchase_amount
from dealerpulse.functions.frames import unique_lines
from dealerpulse.functions.months import add_months, month_start

ATTRS = ("country", "dealer_master_country", "region", "dealer_city", "district_area")
LATEST_ATTRS = ("dealer_master_country", "region", "dealer_city", "district_area")


def attribute_sets(lines: DataFrame) -> DataFrame:
    """Distinct ``(dealer_code, attrs)`` over all lines (copies do not matter for distinct)."""
    return lines.select("dealer_code", *ATTRS).distinct()


def attribute_dates(lines: DataFrame) -> DataFrame:
    """``(dealer_code, attrs, invoice_date)``: every attribute set with the date of its latest line, NULL if none is dated.

    A few rows a dealer that stand for all lines where only attributes and latest dates count.
    """
    return lines.groupBy("dealer_code", *ATTRS).agg(F.max("invoice_date").alias("invoice_date"))


def master_attrs(dealers: DataFrame, columns: Sequence[str] = ("dealer_name", "region", "country", "dealer_city")) -> DataFrame:
    """One row per dealer code: the maximum of each master attribute, separately."""
    return dealers.groupBy("dealer_code").agg(*[F.max(c).alias(c) for c in columns])


def dealer_month_category_rollup(lines: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Sales, purchases and line counts per dealer, attribute set, month and stored category label."""
    base = unique_lines(
        lines.filter(F.col("invoice_date").isNotNull()).select(
            "line_id", "dealer_code", *ATTRS, "invoice_date", "aftersales_category",
            "net_amount", "sales_actual", "dealer_landing_price", "purchase_actual",
        ),
        deduplicated,
    )
    return (
        base.withColumn("invoice_month", F.trunc("invoice_date", "month"))
        .groupBy("dealer_code", *ATTRS, "invoice_month", "aftersales_category")
        .agg(
            money(F.sum(amount())).alias("sales"),
            money(F.sum(purchase_amount())).alias("purchases"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def dealer_month_activity_rollup(lines: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct customers and invoices, sales and purchases per country, dealer and month."""
    base = unique_lines(
        lines.filter(F.col("invoice_date").isNotNull()).select(
            "line_id", "country", "dealer_code", "invoice_date", "customer_code", "invoice_number",
            "net_amount", "sales_actual", "dealer_landing_price", "purchase_actual",
        ),
        deduplicated,
    )
    return (
        base.withColumn("invoice_month", F.trunc("invoice_date", "month"))
        .groupBy("country", "dealer_code", "invoice_month")
        .agg(
            F.countDistinct("customer_code").alias("customers"),
            F.countDistinct("invoice_number").alias("invoices"),
            money(F.sum(amount())).alias("sales"),
            money(F.sum(purchase_amount())).alias("purchases"),
        )
    )


def dealer_latest_attrs(lines: DataFrame) -> DataFrame:
    """Attributes of each (country, dealer) from its latest dated line.

    Ties on the date go to the greatest (dealer_master_country, region,
    dealer_city, district_area), NULL lowest: exactly Spark's ordering of a
    struct, so one ``max`` aggregation does it, over each attribute set's
    latest date instead of all lines.
    """
    latest = F.max(F.struct(F.col("invoice_date"), *[F.col(c) for c in LATEST_ATTRS])).alias("latest")
    return (
        attribute_dates(lines).filter(F.col("invoice_date").isNotNull())
        .groupBy("country", "dealer_code")
        .agg(latest)
        .select(
            "country", "dealer_code",
            *[F.col("latest")[c].alias(c) for c in LATEST_ATTRS],
            F.col("latest")["invoice_date"].alias("last_invoice_date"),
        )
    )


def dealer_lifecycle(lines: DataFrame, as_of: date, new_months: int = 12, lapsed_months: int = 3) -> DataFrame:
    """Trading life cycle per dealer: first and last invoice month, months with lines, and a status.

    ``new`` when the first invoice month is within the ``new_months`` complete
    months before as_of; ``lapsed`` when no line falls in the last
    ``lapsed_months`` complete months; otherwise ``active``.  KPIs zero-fill
    such dealers, so this tells a reader why a dealer shows no history or no
    recent sales.  Lines dated on or after as_of's month are ignored.
    """
    current = month_start(as_of)
    months = (
        lines.filter(F.col("invoice_date").isNotNull() & (F.col("invoice_date") < F.lit(current)))
        .select("dealer_code", F.trunc("invoice_date", "month").alias("m"))
        .distinct()
    )
    per_dealer = months.groupBy("dealer_code").agg(
        F.min("m").alias("first_invoice_month"), F.max("m").alias("last_invoice_month"),
        F.count(F.lit(1)).alias("active_months"),
    )
    status = (
        F.when(F.col("last_invoice_month") < F.lit(add_months(current, -lapsed_months)), "lapsed")
        .when(F.col("first_invoice_month") >= F.lit(add_months(current, -new_months)), "new")
        .otherwise("active")
    )
    return per_dealer.select(
        "dealer_code", "first_invoice_month", "last_invoice_month",
        F.col("active_months").cast("bigint").alias("active_months"), status.alias("status"),
    )
