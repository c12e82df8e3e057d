"""Business rules on KPI results, as boolean and label columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerpulse.operators.rollups import ATTRS

# Talking points per ABC segment (our own wording).
TALKING_POINTS = {
    "A": "Top-third dealer by year-to-date sales: protect the relationship and grow share of wallet.",
    "B": "Middle-third dealer by year-to-date sales: target the categories that lift it into the top third.",
    "C": "Bottom-third dealer by year-to-date sales: review the account and agree a recovery plan.",
}
# Purchase risk levels, most severe first.
RISK_ORDER = ("Critical", "High", "Medium", "Normal", "Cannot Comment")


def _strict(cond: Column) -> Column:
    """A comparison involving NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def target_alerts(targets: DataFrame) -> DataFrame:
    """Trend and miss flags on M3..M1 achievement per row of the sales-versus-target KPI."""
    a1, a2, a3 = F.col("M1_AchvPct"), F.col("M2_AchvPct"), F.col("M3_AchvPct")
    all_missed = _strict((a1 < 100) & (a2 < 100) & (a3 < 100))
    return targets.select(
        "dealer_code", "dealer_name", *ATTRS,
        _strict((a1 > a2) & (a2 > a3)).alias("improving"),
        _strict((a1 < a2) & (a2 < a3)).alias("declining"),
        _strict((a1 >= 100) & (a2 >= 100) & (a3 >= 100)).alias("all_met"),
        all_missed.alias("all_missed"),
        all_missed.alias("high_alert"),
        _strict(a1 < 80).alias("critical"),
    )


def decline_alerts(mom_long: DataFrame) -> DataFrame:
    """Risk level per flagged declining category, with dealer-level alerts.

    Dealer figures are windows over one dealer's flagged categories, at most
    the size of the category list.
    """
    pct = F.col("avg_decline_pct")
    dealer = Window.partitionBy("dealer_code")
    flagged = mom_long.filter(F.col("decline_month_count") >= 2)
    return flagged.select(
        "dealer_code", "category", "avg_decline_pct",
        F.when(pct > 25, "high").when(pct >= 10, "moderate").when(pct < 10, "low").alias("risk_level"),
        F.count(F.lit(1)).over(dealer).cast("bigint").alias("flagged_categories"),
        F.max(_strict(pct > 30)).over(dealer).alias("severe_category"),
    ).withColumn("many_categories", F.col("flagged_categories") > 3).select(
        "dealer_code", "category", "avg_decline_pct", "risk_level", "flagged_categories", "many_categories",
        "severe_category",
    )


def segment_alerts(abc: DataFrame) -> DataFrame:
    """Priority and talking point per dealer from its ABC segment."""
    seg = F.col("segment")
    point = None
    for s, text in TALKING_POINTS.items():
        point = F.when(seg == s, text) if point is None else point.when(seg == s, text)
    return abc.select(
        "dealer_code", "segment",
        F.when(seg == "C", "High").when(seg == "A", "Positive").alias("priority"),
        point.alias("talking_point"),
    )


def dealer_alert_board(profiles: DataFrame, segments: DataFrame, targets: DataFrame, declines: DataFrame,
                       turnover: DataFrame) -> DataFrame:
    """One row of combined alerts per profiled dealer."""
    seg = segments.groupBy("dealer_code").agg(F.max("priority").alias("segment_priority"))
    tgt = targets.groupBy("dealer_code").agg(
        F.bool_or("critical").alias("target_critical"), F.bool_or("all_missed").alias("all_missed")
    )
    dec = declines.groupBy("dealer_code").agg(
        F.max("flagged_categories").alias("flagged_categories"), F.bool_or("severe_category").alias("severe_category")
    )
    severity = F.array_position(F.array(*[F.lit(r) for r in RISK_ORDER]), F.col("purchase_risk_level"))
    risk = turnover.filter(severity > 0).groupBy("dealer_code").agg(F.min(severity).alias("sev")).select(
        "dealer_code", F.element_at(F.array(*[F.lit(r) for r in RISK_ORDER]), F.col("sev").cast("int")).alias("purchase_risk_level")
    )
    board = (
        profiles.select("dealer_code")
        .join(seg, "dealer_code", "left")
        .join(tgt, "dealer_code", "left")
        .join(dec, "dealer_code", "left")
        .join(risk, "dealer_code", "left")
        .select(
            "dealer_code", "segment_priority",
            F.coalesce("target_critical", F.lit(False)).alias("target_critical"),
            F.coalesce("all_missed", F.lit(False)).alias("all_missed"),
            F.coalesce("flagged_categories", F.lit(0)).cast("bigint").alias("flagged_categories"),
            F.coalesce("severe_category", F.lit(False)).alias("severe_category"),
            "purchase_risk_level",
        )
    )
    checks = [
        _strict(F.col("segment_priority") == "High"), F.col("target_critical"), F.col("all_missed"),
        F.col("flagged_categories") > 3, F.col("severe_category"),
        _strict(F.col("purchase_risk_level").isin("Critical", "High")),
    ]
    count = sum((F.when(c, 1).otherwise(0) for c in checks[1:]), F.when(checks[0], 1).otherwise(0))
    return board.withColumn("alert_count", count.cast("int"))
