"""Monthly figures per region, per country and over all dealers, with like-for-like growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerpulse.functions.exprs import money, round_half_away
from dealerpulse.operators.balance import reported_month
from dealerpulse.operators.rollups import master_attrs

FIGURES = {"sales_actual": "sales_actual_MTD", "sales_target": "sales_target_MTD", "purchase_actual": "purchase_actual_MTD", "purchase_target": "purchase_target_MTD"}


def region_scorecard(monthly: DataFrame, dealers: DataFrame) -> DataFrame:
    """Sales, purchases, target achievement and growth per month at three levels, from one aggregation.

    Ratios compare like with like: achievement sums dealers that have both an actual and a target, growth those with
    actuals in both years.  A region or country that is NULL is a group of its own, told from subtotals by ``level``.
    """
    month = reported_month()
    own = monthly.where(month.isNotNull()).select("dealer_code", month.alias("month"), *[F.col(c).alias(name) for name, c in FIGURES.items()], F.lit(None).cast("decimal(18,2)").alias("last_year"), F.lit(True).alias("own"))
    # Each month's actual is also the last year's of the month a year later.
    later = own.where("sales_actual is not null").select("dealer_code", F.add_months("month", 12), *[F.lit(None).cast("decimal(18,2)") for _ in FIGURES], "sales_actual", F.lit(False))
    rows = own.union(later).groupBy("dealer_code", "month").agg(*[F.max(c).alias(c) for c in (*FIGURES, "last_year", "own")]).where("own")
    placed = rows.join(master_attrs(dealers, ["country", "region"]), "dealer_code", "left")

    def share(part: str, whole: str, change: bool = False) -> Column:
        """100 * part / whole, each summed over the dealers that have both."""
        both = F.col(part).isNotNull() & F.col(whole).isNotNull()
        top, bottom = (F.sum(F.when(both, F.col(c))) for c in (part, whole))
        usable = bottom > 0 if change else bottom != 0
        return F.when(usable, round_half_away(F.lit(100.0) * (top - bottom if change else top).cast("double") / bottom.cast("double"), 1))

    sets = [["month", "country", "region"], ["month", "country"], ["month"]]
    grouped = placed.groupingSets([[F.col(c) for c in s] for s in sets], "month", "country", "region").agg(
        F.grouping_id().alias("left_out"), F.count(F.lit(1)).alias("dealers"), money(F.sum("sales_actual")).alias("sales_actual"), money(F.sum("purchase_actual")).alias("purchase_actual"),
        share("sales_actual", "sales_target").alias("sales_achievement_pct"), share("purchase_actual", "purchase_target").alias("purchase_achievement_pct"),
        share("sales_actual", "last_year", change=True).alias("sales_yoy_pct"))
    level = F.when(F.col("left_out") == 0, "region").when(F.col("left_out") == 1, "country").otherwise("all")
    return grouped.select(level.alias("level"), "month", "country", "region", *[c for c in grouped.columns if c not in ("month", "country", "region", "left_out")])
