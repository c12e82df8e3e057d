"""Which attributes a dealer had at what time, from what its invoice lines say."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerpulse.functions.exprs import amount, money
from dealerpulse.functions.frames import unique_lines
from dealerpulse.operators.rollups import ATTRS


def dealer_attribute_history(lines: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per dealer and unbroken run of months with equal attributes, with validity dates that leave no gap.

    A month has the attributes that most of its lines carry (ties: the greatest).  Values that differ in outer spaces
    or capitals are one value, shown in its greatest form.  Lines are reduced to one row for each dealer, month and
    set of attributes before anything is compared.
    """
    dated = lines.where(F.col("invoice_date").isNotNull()).select("line_id", "dealer_code", "invoice_date", *ATTRS, "net_amount", "sales_actual")
    shown = [F.when(F.trim(a) != "", F.trim(a)).alias(a) for a in ATTRS]
    cleaned = unique_lines(dated, deduplicated).select("dealer_code", F.trunc("invoice_date", "month").alias("month"), *shown, amount().alias("amount"))
    sets = cleaned.groupBy("dealer_code", "month", *[F.lower(a).alias(f"{a}_key") for a in ATTRS]).agg(
        *[F.max(a).alias(a) for a in ATTRS], F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("sales"))
    by_dealer = sets.repartition("dealer_code")  # every step from here on works within one dealer's few rows
    forms = by_dealer.select("dealer_code", "month", "lines", "sales", *[F.max(a).over(Window.partitionBy("dealer_code", f"{a}_key")).alias(a) for a in ATTRS])
    months = forms.groupBy("dealer_code", "month").agg(F.max_by(F.struct(*ATTRS), F.struct("lines", *ATTRS)).alias("attrs"), F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    order = Window.partitionBy("dealer_code").orderBy("month")
    same = reduce(lambda a, b: a & b, (F.col("attrs")[a].eqNullSafe(F.lag("attrs").over(order)[a]) for a in ATTRS))
    starts = (F.row_number().over(order) == 1) | ~same
    runs = months.withColumn("starts", starts).withColumn("run", F.count_if("starts").over(order))
    rows = runs.groupBy("dealer_code", "run").agg(F.min("month").alias("valid_from"), F.first("attrs").alias("attrs"), F.sum("lines").alias("lines"), money(F.sum("sales")).alias("sales"))
    until = F.date_sub(F.lead("valid_from").over(Window.partitionBy("dealer_code").orderBy("valid_from")), 1)
    return rows.select("dealer_code", "valid_from", until.alias("valid_to"), *[F.col("attrs")[a].alias(a) for a in ATTRS], "lines", "sales")


def attributes_at(dated: DataFrame, history: DataFrame, day: str = "invoice_date") -> DataFrame:
    """Rows of ``dated`` (dealer_code and a date) with the attributes that their dealer had then, in ``attrs``.

    A dealer's whole history is one small array, so no row meets more than one row of its dealer.
    """
    periods = history.groupBy("dealer_code").agg(F.collect_list(F.struct("valid_from", "valid_to", F.struct(*ATTRS).alias("attrs"))).alias("periods"))
    joined = dated.join(periods, "dealer_code", "left")
    valid = F.filter("periods", lambda p: (p["valid_from"] <= F.col(day)) & (p["valid_to"].isNull() | (F.col(day) <= p["valid_to"])))
    return joined.withColumn("attrs", F.get(valid, F.lit(0))["attrs"]).drop("periods")
