"""Customers who stopped buying from a dealer, and what they were worth."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerpulse import config
from dealerpulse.functions.exprs import amount, money, trimmed
from dealerpulse.functions.frames import row_numbers, unique_lines
from dealerpulse.functions.months import Months, month_number
from dealerpulse.session import stored


def lost_customers(lines: DataFrame, as_of: date = config.AS_OF, quiet_months: int = 3, known_months: int = 12, deduplicated: bool = False) -> DataFrame:
    """Customers whose latest line at a dealer lies in the ``known_months`` before the last ``quiet_months``, ranked by their sales then.

    Any later line, also one after as_of, means that the customer is not lost.  Lines are reduced to one row for each
    dealer and customer; a dealer with very many lost customers is ranked in several tasks.
    """
    months = Months(as_of)
    start, end = months.start(quiet_months + known_months), months.end(quiet_months + 1)
    recent = lines.where(F.col("invoice_date") >= F.lit(start)).select("line_id", "dealer_code", "customer_code", "invoice_date", "net_amount", "sales_actual")
    known = F.col("invoice_date") < F.lit(end)
    month = F.call_function("shiftleft", F.lit(1).cast("long"), (month_number(F.col("invoice_date")) - month_number(F.lit(start))).cast("int"))
    customer = F.when(trimmed(F.col("customer_code")) != "", F.col("customer_code"))
    per_customer = unique_lines(recent, deduplicated).groupBy("dealer_code", customer.alias("customer_code")).agg(
        F.max("invoice_date").alias("last_invoice_date"), F.bit_count(F.bit_or(F.when(known, month))).cast("long").alias("active_months"), F.sum(F.when(known, amount())).alias("sales"))
    per_customer = stored(per_customer, "customer-sales")
    totals = per_customer.groupBy("dealer_code").agg(F.sum("sales").alias("dealer_sales"))
    lost = per_customer.where(F.col("customer_code").isNotNull() & (F.col("last_invoice_date") < F.lit(end)))
    ranked = row_numbers(lost, ["dealer_code"], [F.col("sales").desc(), F.col("customer_code").asc()], "value_rank")
    share = F.when(F.col("dealer_sales") > 0, F.lit(100.0) * F.col("sales").cast("double") / F.col("dealer_sales").cast("double"))
    return ranked.join(totals, "dealer_code").select(
        "dealer_code", "customer_code", "last_invoice_date", "active_months", money(F.col("sales")).alias("sales"), share.alias("dealer_share_pct"), F.col("value_rank").cast("long").alias("value_rank"))
