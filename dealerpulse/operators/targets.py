"""Actual against target for the last three complete months (sales and purchases)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerpulse import config
from dealerpulse.functions.exprs import health_tag, in_scope, money, round_half_away
from dealerpulse.functions.frames import ntile_by
from dealerpulse.functions.months import Months
from dealerpulse.operators.rollups import ATTRS, attribute_sets

KEY = ("dealer_code", "dealer_name", *ATTRS)


def _achievement(actual: Column, target: Column) -> Column:
    """``actual / target * 100`` at one decimal; NULL when the target is NULL or 0."""
    t = target.cast("double")
    return F.when(t != 0, round_half_away(actual.cast("double") / t * F.lit(100.0), 1))


def _versus_target(monthly: DataFrame, masters: DataFrame, lines: DataFrame, as_of: date, actual: str, target: str,
                   attr_sets: DataFrame | None) -> DataFrame:
    months = Months(as_of)
    cols = []
    period_filter = None
    for n in (3, 2, 1):
        start = months.start(n)
        hit = (F.col("year") == start.year) & (F.col("month") == start.month)
        period_filter = hit if period_filter is None else (period_filter | hit)
        cols += [F.max(F.when(hit, F.col(actual))).alias(f"M{n}_Actual"), F.max(F.when(hit, F.col(target))).alias(f"M{n}_Target")]
    figures = monthly.filter(period_filter).groupBy("dealer_code").agg(*cols)
    if attr_sets is None:
        attr_sets = attribute_sets(lines)
    rows = masters.join(attr_sets, "dealer_code", "left").join(figures, "dealer_code", "left")
    out = []
    for n in (3, 2, 1):
        a, t = F.col(f"M{n}_Actual"), F.col(f"M{n}_Target")
        out += [a, t, money(a - t).alias(f"M{n}_Gap_EUR"), _achievement(a, t).alias(f"M{n}_AchvPct")]
    return rows.select(*KEY, *out)


def sale_revenue_vs_target(monthly: DataFrame, dealers: DataFrame, lines: DataFrame, as_of: date = config.AS_OF,
                           scope: Sequence[str] | None = config.SCOPE, attr_sets: DataFrame | None = None) -> DataFrame:
    """Sales actual, target, gap and achievement for M3..M1 per master dealer and line attribute set.

    The scope applies to the master's region, so an in-scope dealer without
    lines keeps a row with NULL attributes.
    """
    masters = dealers.filter(in_scope(F.col("region"), scope)).select("dealer_code", "dealer_name").distinct()
    return _versus_target(monthly, masters, lines, as_of, "sales_actual_MTD", "sales_target_MTD", attr_sets)


def purchase_revenue_vs_target(monthly: DataFrame, dealers: DataFrame, lines: DataFrame, as_of: date = config.AS_OF,
                               scope: Sequence[str] | None = config.SCOPE,
                               attr_sets: DataFrame | None = None) -> DataFrame:
    """Purchase actual, target, gap and achievement for M3..M1, plus a health
    tier on M1 achievement within the lines' country.

    All rows are ranked first; the scope then applies to the lines' region,
    which drops dealers without lines.
    """
    masters = dealers.select("dealer_code", "dealer_name").distinct()
    rows = _versus_target(monthly, masters, lines, as_of, "purchase_actual_MTD", "purchase_target_MTD", attr_sets)
    ties = [F.col("dealer_code").asc()] + [F.col(a).asc_nulls_first() for a in ATTRS]
    ties += [F.col("dealer_name").asc_nulls_first()]
    tiered = ntile_by(rows, 3, F.coalesce(F.col("M1_AchvPct"), F.lit(0.0)), descending=False, tie_break=ties,
                      partition=["country"], name="m1_achv_tile")
    return (
        tiered.withColumn("M1_Achievement_Health_Tag", health_tag(F.col("m1_achv_tile")))
        .filter(in_scope(F.col("region"), scope))
        .select(*rows.columns, "m1_achv_tile", "M1_Achievement_Health_Tag")
    )
