"""ABC segmentation of dealers.

``abc_segmentation`` splits in-scope dealers into thirds by year-to-date
sales; ``weekly_growth_abc`` is the older weekly view with fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerpulse import config
from dealerpulse.functions.exprs import in_scope, money, ratio_pct, round_half_away
from dealerpulse.functions.frames import ntile_by, unique_lines
from dealerpulse.operators.rollups import master_attrs

SEGMENTS = ("A", "B", "C")


def abc_segmentation(monthly: DataFrame, dealers: DataFrame, as_of: date = config.AS_OF,
                     scope: Sequence[str] | None = config.SCOPE) -> DataFrame:
    """A/B/C thirds of in-scope dealers by year-to-date sales.

    Per dealer the maximum YTD of ``year(as_of)`` (not the latest month), master
    attributes as per-column maxima, then an exact three-way tile over all
    in-scope dealers (``ntile_by``: range-bucketed numbering, so no single task
    holds every dealer).
    """
    ytd = (
        monthly.filter((F.col("year") == as_of.year) & F.col("sales_actual_YTD").isNotNull())
        .groupBy("dealer_code")
        .agg(F.max("sales_actual_YTD").alias("ytd"))
    )
    scoped = ytd.join(master_attrs(dealers), "dealer_code", "left").filter(in_scope(F.col("region"), scope))
    ranked = ntile_by(scoped, 3, F.col("ytd"), descending=True, tie_break=[F.col("dealer_code").asc()], name="quantile")
    return ranked.select(
        "dealer_code", "dealer_name", "region", "country", "dealer_city",
        F.round("ytd", 0).cast("decimal(18,0)").alias("ytd_sales_eur"),
        "quantile",
    ).withColumn(
        "segment", F.element_at(F.array(*[F.lit(s) for s in SEGMENTS]), F.col("quantile"))
    )


def weekly_growth_abc(lines: DataFrame, weeks: Sequence[int] = config.WEEKS, a_min: float = config.WEEKLY_A_MIN,
                      b_min: float = config.WEEKLY_B_MIN, deduplicated: bool = False) -> DataFrame:
    """All-time sales, sales per ISO week number (any year), the growth between
    the last two weeks and a fixed-threshold A/B/C label, per dealer."""
    base = unique_lines(lines.select("line_id", "dealer_code", "invoice_date", "net_amount"), deduplicated)
    week = F.weekofyear("invoice_date")
    sums = base.groupBy("dealer_code").agg(
        F.sum("net_amount").alias("total"),
        *[F.sum(F.when(week == w, F.col("net_amount"))).alias(f"week_{w}_sales") for w in weeks],
    )
    prev, last = f"week_{weeks[-2]}_sales", f"week_{weeks[-1]}_sales"
    total = money(F.round("total", 2))
    return sums.select(
        "dealer_code",
        total.alias("total_sales"),
        *[money(F.col(f"week_{w}_sales")).alias(f"week_{w}_sales") for w in weeks],
        round_half_away(ratio_pct(F.col(last) - F.col(prev), F.col(prev)), 2)
        .alias(f"wow_{weeks[-2]}_{weeks[-1]}_growth_pct"),
        F.when(total > a_min, "A").when(total > b_min, "B").otherwise("C").alias("dealer_ABC_seg"),
    )
