"""Load validation, late-line restatement and approximate screening counts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerpulse.functions.exprs import amount, money, trimmed
from dealerpulse.functions.frames import unique_lines
from dealerpulse.sources.schemas import INVOICE_LINES

# Quarantine reason codes, in the order they are tested.
REASONS = ("blank_dealer", "no_invoice_date", "no_sales_amount", "no_purchase_amount")
CUTOFF = datetime(2026, 9, 1, tzinfo=timezone.utc)


def validate_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: its number of copies, one copy's columns, status and reasons.

    Copies are identical, so any copy stands for all; the grouping by
    ``line_id`` is evenly spread (no hot key).
    """
    cols = INVOICE_LINES.fieldNames()
    grouped = lines.groupBy("line_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.first(F.struct(*[F.col(c) for c in cols if c != "line_id"])).alias("row"),
    )
    row = F.col("row")
    checks = [
        row["dealer_code"].isNull() | (trimmed(row["dealer_code"]) == ""),
        row["invoice_date"].isNull(),
        row["net_amount"].isNull() & row["sales_actual"].isNull(),
        row["dealer_landing_price"].isNull() & row["purchase_actual"].isNull(),
    ]
    reasons = F.array_sort(F.filter(
        F.array(*[F.when(c, F.lit(code)) for c, code in zip(checks, REASONS)]), lambda x: x.isNotNull()
    ))
    return grouped.select(
        "line_id", "copies", row.alias("row"), reasons.alias("reasons"),
    ).withColumn("status", F.when(F.size("reasons") == 0, "clean").otherwise("quarantined"))


def validation_summary(validated: DataFrame) -> DataFrame:
    return validated.select("line_id", "copies", "status", "reasons")


def write_validated(validated: DataFrame, path: str) -> DataFrame:
    """Write every line once, by status and invoice month, and return the stored table.

    Source columns are unchanged.  Lines are dealt by status and month; Spark then splits what is large among several
    tasks and merges what is small, so both tasks and files follow the size of a month.
    """
    cols = [F.col("line_id") if c == "line_id" else F.col("row")[c].alias(c) for c in INVOICE_LINES.fieldNames()]
    rows = validated.select(*cols, "copies", "reasons", "status", F.trunc(F.col("row")["invoice_date"], "month").alias("invoice_month"))
    rows.hint("rebalance", F.col("status"), F.col("invoice_month")).write.partitionBy("status", "invoice_month").parquet(path)
    return validated.sparkSession.read.schema(rows.schema).parquet(path)


def late_line_restatement(lines: DataFrame, cutoff: datetime = CUTOFF, deduplicated: bool = False) -> DataFrame:
    """Dealer-months before the cutoff whose sales moved because lines were loaded at or after the cutoff."""
    cut = F.lit(cutoff).cast("timestamp")
    d = F.col("invoice_date")
    base = unique_lines(
        lines.filter(d.isNotNull() & (d < F.lit(cutoff.date()))).select(
            "line_id", "dealer_code", "invoice_date", "loaded_at", "net_amount", "sales_actual"
        ),
        deduplicated,
    )
    late = F.col("loaded_at") >= cut
    return (
        base.withColumn("invoice_month", F.trunc("invoice_date", "month"))
        .groupBy("dealer_code", "invoice_month")
        .agg(
            money(F.coalesce(F.sum(F.when(~late, amount())), F.lit(0))).alias("sales_at_cutoff"),
            money(F.sum(amount())).alias("sales_now"),
            F.count_if(late).alias("late_lines"),
        )
        .filter(F.col("late_lines") > 0)
    )


def approx_customer_counts(lines: DataFrame, rsd: float = 0.01, deduplicated: bool = False) -> DataFrame:
    """Per dealer and month: exact distinct lines and a HyperLogLog++ estimate of distinct customers.

    The estimate is hash-based, so it does not depend on row order or partitioning.  Its state takes 13 KB a group
    however few customers there are, so a window computes one group after another over distinct customers: a task
    never holds the states of all its groups.
    """
    base = unique_lines(
        lines.filter(F.col("invoice_date").isNotNull()).select("line_id", "dealer_code", "invoice_date", "customer_code"),
        deduplicated,
    )
    customers = (
        base.withColumn("invoice_month", F.trunc("invoice_date", "month"))
        .groupBy("dealer_code", "invoice_month", "customer_code")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    estimate = F.approx_count_distinct("customer_code", rsd).over(Window.partitionBy("dealer_code", "invoice_month"))
    return (
        customers.withColumn("estimate", estimate)
        .groupBy("dealer_code", "invoice_month")
        .agg(F.sum("lines").alias("exact_lines"), F.max("estimate").cast("double").alias("approx_customers"))
    )
