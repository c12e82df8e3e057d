"""Distinct customers over any range of months, from small stored summaries instead of invoice lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerpulse import config
from dealerpulse.functions.exprs import trimmed
from dealerpulse.functions.months import add_months, month_number, month_start

GROUP = ("level", "country", "dealer_code")


def customer_summaries(lines: DataFrame, precision: int = 14) -> DataFrame:
    """A mergeable summary (HyperLogLog sketch) of the customers of every dealer and every country in each month.

    Columns: level, country, dealer_code, month, customers.  A summary takes at most 2^precision bytes however many
    customers it has seen, and is off by about 1.04 / sqrt(2^precision), 0.8% by default.  Customers are made distinct
    first, so that repeated lines cost one comparison; they change no summary.
    """
    known = lines.where(F.col("invoice_date").isNotNull() & (trimmed(F.col("customer_code")) != ""))
    seen = known.select("country", "dealer_code", F.trunc("invoice_date", "month").alias("month"), "customer_code").distinct()
    levels = F.explode(F.array(
        F.struct(F.lit("dealer").alias("level"), F.lit(None).cast("string").alias("country"), F.col("dealer_code").alias("dealer_code")),
        F.struct(F.lit("country").alias("level"), F.col("country").alias("country"), F.lit(None).cast("string").alias("dealer_code"))))
    return seen.select(levels.alias("g"), "month", "customer_code").groupBy("g.level", "g.country", "g.dealer_code", "month").agg(
        F.hll_sketch_agg("customer_code", precision).alias("customers"))


def _estimate(summary: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(summary), F.lit(0)).cast("double").alias("approx_customers")


def customers_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """Distinct customers of every group in the months from ``first`` to ``last``: (level, country, dealer_code, approx_customers)."""
    within = summaries.where(F.col("month").between(F.lit(month_start(first)), F.lit(month_start(last))))
    return within.groupBy(*GROUP).agg(_estimate(F.hll_union_agg("customers")))


def customer_reach(summaries: DataFrame, as_of: date = config.AS_OF, months: int = 12) -> DataFrame:
    """Distinct customers of every group in each month and the ``months - 1`` before it, up to the last complete month.

    Months without customers are included from a group's first month on.
    """
    last = add_months(as_of, -1)
    past = summaries.where(F.col("month") <= F.lit(last))
    series = past.groupBy(*GROUP).agg(F.sequence(F.min("month"), F.lit(last), F.expr("interval 1 month")).alias("all"))
    empty = series.select(*GROUP, F.explode("all").alias("month"), F.lit(None).cast("binary").alias("customers"))
    before = Window.partitionBy(*GROUP).orderBy(month_number(F.col("month"))).rangeBetween(1 - months, 0)
    rows = past.select(*empty.columns, F.lit(False).alias("listed")).union(empty.withColumn("listed", F.lit(True)))
    return rows.select(*GROUP, "month", "listed", F.hll_union_agg("customers").over(before).alias("merged")).where("listed").select(*GROUP, "month", _estimate(F.col("merged")))
