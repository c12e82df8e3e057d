"""Invoice lines far too large for their category, which distort every KPI of their dealer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerpulse.functions.exprs import amount, money
from dealerpulse.functions.frames import unique_lines
from dealerpulse.functions.joins import join_null_safe
from dealerpulse.session import stored


def exact_medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """The exact median of positive whole numbers for each key, doubled so that it stays whole: (key, median_x2).

    No task holds a key's values.  First they are counted by range, each range about a thousandth as wide as its
    values are large; then only the range that holds the middle is counted value by value.
    """
    # How many binary digits a value has, then the highest 11 of them: both together rise with the value.
    digits = F.length(F.bin(value))
    top = F.call_function("shiftright", F.col(value), F.greatest(digits - 11, F.lit(0)))
    ranged = values.select(key, value, F.struct(digits.alias("digits"), top.alias("top")).alias("range"))
    counts = ranged.groupBy(key, "range").agg(F.count(F.lit(1)).alias("n"))
    sofar = Window.partitionBy(key).orderBy("range")
    counts = counts.select(key, "range", "n", F.sum("n").over(sofar).alias("upto"), F.sum("n").over(Window.partitionBy(key)).alias("total"))
    # The two middle places, which are one for an odd number of values.
    first, second = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = counts.where((F.col("upto") >= first) & (F.col("upto") - F.col("n") < second)).select(
        key, "range", (F.col("upto") - F.col("n")).alias("before"), first.alias("first"), second.alias("second"))
    exact = join_null_safe(ranged, middle, [key, "range"]).groupBy(key, "range", "before", "first", "second", value).agg(F.count(F.lit(1)).alias("n"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(key, "range").orderBy(value))
    placed = exact.select(key, value, "first", "second", "n", upto.alias("upto"))
    at = lambda place: F.sum(F.when((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place), F.col(value)))
    return placed.groupBy(key).agg((at(F.col("first")) + at(F.col("second"))).alias("median_x2"))


def oversized_lines(lines: DataFrame, factor: int = 100, deduplicated: bool = False) -> DataFrame:
    """Lines whose amount, either way, is over ``factor`` times their category's median, with the month's sales with and without such lines.

    The median is over all amounts but 0 of a category as it is stored, of all dealers and dates.  Both monthly sums
    are NULL for undated lines.
    """
    slim = unique_lines(lines.select("line_id", "dealer_code", "invoice_date", "aftersales_category", "net_amount", "sales_actual"), deduplicated)
    slim = stored(slim.select("line_id", "dealer_code", F.trunc("invoice_date", "month").alias("invoice_month"), "aftersales_category", amount().alias("amount"),
                              (F.abs(amount()) * 100).cast("long").alias("cents")), "line-amounts")
    typical = exact_medians(slim.where("cents > 0"), "aftersales_category", "cents")
    judged = join_null_safe(slim, typical, ["aftersales_category"], "left")
    judged = judged.withColumn("oversized", F.coalesce(F.col("cents").cast("decimal(20,0)") * 2 > F.col("median_x2").cast("decimal(20,0)") * factor, F.lit(False)))
    months = judged.where("invoice_month is not null").groupBy("dealer_code", "invoice_month").agg(
        money(F.sum("amount")).alias("month_sales"), money(F.coalesce(F.sum(F.when(~F.col("oversized"), F.col("amount"))), F.lit(0))).alias("month_sales_without"),
        F.max("oversized").alias("any")).where("any")
    return judged.where("oversized").join(months, ["dealer_code", "invoice_month"], "left").select(
        "line_id", "dealer_code", "invoice_month", "aftersales_category", money(F.col("amount")).alias("amount"),
        (F.col("median_x2").cast("double") / 200.0).alias("typical_amount"), "month_sales", "month_sales_without")
