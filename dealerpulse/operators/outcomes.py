"""What followed a dealer visit: sales in the months before and after it, against all dealers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerpulse import config
from dealerpulse.functions.exprs import amount, calendar_date, money
from dealerpulse.functions.frames import unique_lines
from dealerpulse.functions.months import month_number, month_start
from dealerpulse.session import stored


def _change_pct(before: Column, after: Column) -> Column:
    return F.when(before > 0, F.lit(100.0) * (after - before).cast("double") / before.cast("double"))


def visit_outcomes(visits: DataFrame, lines: DataFrame, as_of: date = config.AS_OF, months: int = 3, deduplicated: bool = False) -> DataFrame:
    """Per submitted visit: sales of the dealer in the ``months`` before and after the visit's month, and the change over all dealers.

    Visits count once the months after them are complete.  Lines are reduced to monthly sums first; a visited month
    joins its dealer's sums as a row of 0, and moving ranges over at most one row for each month give both sides of
    it.  So neither a dealer's many lines nor its many visits multiply each other.
    """
    current = month_start(as_of)
    day = calendar_date(F.col("visit_date"))
    done = visits.where((F.col("target") == "capture") & (F.col("status") == "submitted")).select("dealer_code", "visit_id", day.alias("visit_date"))
    done = done.withColumn("month", month_number(F.col("visit_date"))).where(F.col("month") + months < month_number(F.lit(current)))

    dated = lines.where(F.col("invoice_date") < F.lit(current)).select("line_id", "dealer_code", "invoice_date", "net_amount", "sales_actual")
    own = unique_lines(dated, deduplicated).groupBy("dealer_code", month_number(F.col("invoice_date")).alias("month")).agg(F.sum(amount()).alias("sales"))
    own, done = stored(own, "monthly-sales"), stored(done, "submitted-visits")
    everyone = own.groupBy(F.lit(None).cast("string").alias("dealer_code"), "month").agg(F.sum("sales").alias("sales"))
    visited = done.select("dealer_code", "month").distinct()
    visited = visited.union(visited.select(F.lit(None).cast("string"), "month").distinct()).withColumn("sales", F.lit(0))
    series = own.union(everyone).union(visited).groupBy("dealer_code", "month").agg(F.sum("sales").alias("sales"))
    order = Window.partitionBy("dealer_code").orderBy("month")
    total = lambda first, last: money(F.coalesce(F.sum("sales").over(order.rangeBetween(first, last)), F.lit(0)))
    around = series.select("dealer_code", "month", total(-months, -1).alias("sales_before"), total(1, months).alias("sales_after"))

    all_dealers = around.where("dealer_code is null").select("month", _change_pct(F.col("sales_before"), F.col("sales_after")).alias("all_dealers_change_pct"))
    out = done.join(around, ["dealer_code", "month"]).join(all_dealers, "month")
    change = _change_pct(F.col("sales_before"), F.col("sales_after"))
    return out.select("dealer_code", "visit_id", "visit_date", "sales_before", "sales_after", change.alias("change_pct"), "all_dealers_change_pct",
                      (change - F.col("all_dealers_change_pct")).alias("lead_pct"))
