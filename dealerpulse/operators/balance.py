"""Sales and purchases of a dealer set against each other, and against what another system reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerpulse import config
from dealerpulse.functions.exprs import amount, money, purchase_amount
from dealerpulse.functions.frames import unique_lines
from dealerpulse.functions.months import add_months, month_start

MONEY_COLUMNS = ("net_amount", "sales_actual", "dealer_landing_price", "purchase_actual")


def _monthly(lines: DataFrame, deduplicated: bool) -> DataFrame:
    """Invoiced sales and purchases per dealer and month; undated lines are left out."""
    dated = lines.where(F.col("invoice_date").isNotNull()).select("line_id", "dealer_code", "invoice_date", *MONEY_COLUMNS)
    return unique_lines(dated, deduplicated).groupBy("dealer_code", F.trunc("invoice_date", "month").alias("month")).agg(
        money(F.sum(purchase_amount())).alias("purchases"), money(F.sum(amount())).alias("sales"))


def _pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole``, NULL unless ``whole`` is above 0."""
    return F.when(whole > 0, F.lit(100.0) * part.cast("double") / whole.cast("double"))


def purchase_sellout_ratio(lines: DataFrame, as_of: date = config.AS_OF, low_activity_pct: float = -15.0, deduplicated: bool = False) -> DataFrame:
    """Per dealer and month: purchases against sales of three months, and both against the three months before.

    ``restocking_risk`` marks dealers whose purchases fell below ``low_activity_pct`` while sales did not fall.  Each
    dealer's months run without gaps from its first line to the last complete month, those without lines holding 0.
    """
    current = month_start(as_of)
    sums = _monthly(lines.where(F.col("invoice_date") < F.lit(current)), deduplicated)
    months = F.sequence(F.min("month"), F.lit(add_months(current, -1)), F.expr("interval 1 month"))
    empty = sums.groupBy("dealer_code").agg(months.alias("months")).select("dealer_code", F.explode("months").alias("month"), F.lit(0).alias("purchases"), F.lit(0).alias("sales"))
    series = sums.union(empty).groupBy("dealer_code", "month").agg(money(F.sum("purchases")).alias("purchases"), money(F.sum("sales")).alias("sales"))
    order = Window.partitionBy("dealer_code").orderBy("month")
    over = lambda name, first, last: F.sum(name).over(order.rowsBetween(first, last))
    rows = series.select("dealer_code", "month", "purchases", "sales", F.row_number().over(order).alias("nth"), over("purchases", -2, 0).alias("p"), over("sales", -2, 0).alias("s"),
                         over("purchases", -5, -3).alias("p0"), over("sales", -5, -3).alias("s0"))
    ratio = F.when((F.col("nth") > 2) & (F.col("s") > 0), F.col("p").cast("double") / F.col("s").cast("double"))
    purchase_change, sales_change = (F.when(F.col("nth") > 5, _pct(F.col(now) - F.col(before), F.col(before))) for now, before in (("p", "p0"), ("s", "s0")))
    out = rows.select("dealer_code", "month", "purchases", "sales", ratio.alias("ratio_3m"), purchase_change.alias("purchase_change_pct"), sales_change.alias("sales_change_pct"))
    risk = (F.col("purchase_change_pct") < low_activity_pct) & (F.col("sales_change_pct") >= 0)
    return out.withColumn("restocking_risk", F.coalesce(risk, F.lit(False)))


def sales_reconciliation(lines: DataFrame, monthly: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Invoiced against reported sales and purchases per dealer and month, also where only one side has rows.

    The absent side's amounts are NULL.  Both sides are reduced to dealer and month before they meet, in one
    aggregation instead of an outer join.
    """
    nothing = lambda: F.lit(None).cast("decimal(18,2)")
    invoiced = _monthly(lines, deduplicated).select("dealer_code", "month", F.lit(True).alias("invoices"), F.col("sales").alias("invoiced_sales"), F.col("purchases").alias("invoiced_purchases"),
                                                    nothing().alias("reported_sales"), nothing().alias("reported_purchases"))
    month = reported_month()
    reported = monthly.where(month.isNotNull()).select("dealer_code", month.alias("month"), F.lit(False), nothing(), nothing(), "sales_actual_MTD", "purchase_actual_MTD")
    both = invoiced.union(reported).groupBy("dealer_code", "month").agg(
        F.when(~F.bool_or("invoices"), "reports_only").when(F.bool_and("invoices"), "invoices_only").otherwise("both").alias("status"),
        *[F.max(c).alias(c) for c in ("invoiced_sales", "reported_sales", "invoiced_purchases", "reported_purchases")])
    columns = ["dealer_code", "month", "status"]
    for name in ("sales", "purchases"):
        invoiced_, reported_ = F.col(f"invoiced_{name}"), F.col(f"reported_{name}")
        gap = reported_ - invoiced_
        columns += [f"invoiced_{name}", f"reported_{name}", money(gap).alias(f"{name}_gap"), _pct(gap, invoiced_).alias(f"{name}_gap_pct")]
    return both.select(*columns)


def reported_month() -> Column:
    """First day of the month that ``year`` and ``month`` name, NULL if there is no such month."""
    real = F.col("year").between(1, 9999) & F.col("month").between(1, 12)
    return F.when(real, F.make_date("year", "month", F.lit(1)))
