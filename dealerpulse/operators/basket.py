"""Market-basket gaps: which categories a dealer orders together less often
than its country does.

A basket is one purchase order of a dealer.  For an ordered category pair
(X, Y), confidence is the share of baskets holding X that also hold Y.  The
pair counts are formed inside each basket from its distinct category labels,
so the work per basket is bounded by the size of the category vocabulary,
whatever the number of lines or dealers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerpulse import config
from dealerpulse.functions.exprs import in_scope, ratio_pct, round_half_away
from dealerpulse.functions.joins import join_null_safe
from dealerpulse.operators.rollups import master_attrs

BASKET_COLUMNS = (
    "country", "dealer_code", "dealer_master_name", "dealer_city", "district_area", "region",
    "antecedent_category", "below_benchmark_category", "country_confidence_pct", "dealer_confidence_pct",
    "confidence_gap_pct", "country_antecedent_baskets", "country_joint_baskets", "dealer_antecedent_baskets",
    "dealer_joint_baskets", "analysis_period_start", "analysis_period_end_exclusive",
)


def latest_district(lines: DataFrame) -> DataFrame:
    """Per dealer, the district of its latest dated line (ties to the greatest district)."""
    return (
        lines.filter(F.col("invoice_date").isNotNull())
        .groupBy("dealer_code", "district_area")
        .agg(F.max("invoice_date").alias("invoice_date"))
        .groupBy("dealer_code")
        .agg(F.max(F.struct("invoice_date", "district_area")).alias("latest"))
        .select("dealer_code", F.col("latest")["district_area"].alias("district_area"))
    )


def basket_counts(orders: DataFrame, start: date, end: date) -> DataFrame:
    """Per dealer, antecedent and joint basket counts in one aggregation.

    A basket's category set comes from ``collect_set`` (so re-sent copies of a
    line change nothing); each basket then emits one row per label X
    (``consequent`` NULL, an antecedent) and one per ordered pair (X, Y).
    """
    d = F.col("order_date")
    label = F.col("aftersales_category")
    baskets = (
        orders.filter((d >= F.lit(start)) & (d < F.lit(end)) & label.isNotNull() & (F.trim(label) != ""))
        .groupBy("dealer_code", "order_number")
        .agg(F.collect_set("aftersales_category").alias("cats"))
    )
    items = F.transform("cats", lambda x: F.transform(
        F.concat(F.array(F.lit(None).cast("string")), F.filter("cats", lambda y: y != x)),
        lambda y: F.named_struct(F.lit("antecedent"), x, F.lit("consequent"), y),
    ))
    return (
        baskets.select("dealer_code", F.inline(F.flatten(items)))
        .groupBy("dealer_code", "antecedent", "consequent")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def build_basket_gaps(orders: DataFrame, dealers: DataFrame, lines: DataFrame, start: date = config.BENCHMARK_START,
                      end: date = config.BENCHMARK_END) -> DataFrame:
    """Per dealer and ordered category pair: dealer and country confidence,
    kept where the dealer is below its country (a pair the dealer never
    ordered together counts with 0 joint baskets).

    Country figures are sums of the dealer counts (each basket belongs to one
    dealer), so the fact is aggregated once; everything after that runs on
    dealer x category-pair rows.
    """
    masters = master_attrs(dealers, ("dealer_name", "country", "region", "dealer_city")).withColumnRenamed(
        "dealer_name", "dealer_master_name"
    )
    counts = basket_counts(orders, start, end).join(masters.select("dealer_code", "country"), "dealer_code")
    country = counts.groupBy("country", "antecedent", "consequent").agg(F.sum("n").alias("cn"))
    country_rules = join_null_safe(
        country.filter(F.col("consequent").isNotNull()).withColumnRenamed("cn", "country_joint_baskets"),
        country.filter(F.col("consequent").isNull()).select(
            "country", "antecedent", F.col("cn").alias("country_antecedent_baskets")),
        ["country", "antecedent"],
    )
    dealer_ante = counts.filter(F.col("consequent").isNull()).select(
        "dealer_code", "country", "antecedent", F.col("n").alias("dealer_antecedent_baskets")
    )
    dealer_joint = counts.filter(F.col("consequent").isNotNull()).select(
        "dealer_code", "antecedent", "consequent", F.col("n").alias("dealer_joint_baskets")
    )
    candidates = join_null_safe(dealer_ante, country_rules, ["country", "antecedent"])
    scored = (
        candidates.join(dealer_joint, ["dealer_code", "antecedent", "consequent"], "left")
        .withColumn("dealer_joint_baskets", F.coalesce(F.col("dealer_joint_baskets"), F.lit(0)).cast("bigint"))
        .withColumn("dealer_conf", ratio_pct(F.col("dealer_joint_baskets"), F.col("dealer_antecedent_baskets")))
        .withColumn("country_conf", ratio_pct(F.col("country_joint_baskets"), F.col("country_antecedent_baskets")))
        .filter(F.col("dealer_conf") < F.col("country_conf"))
    )
    return (
        scored.join(masters.drop("country"), "dealer_code")
        .join(latest_district(lines), "dealer_code", "left")
        .select(
            "country", "dealer_code", "dealer_master_name", "dealer_city", "district_area", "region",
            F.col("antecedent").alias("antecedent_category"), F.col("consequent").alias("below_benchmark_category"),
            round_half_away(F.col("country_conf"), 2).alias("country_confidence_pct"),
            round_half_away(F.col("dealer_conf"), 2).alias("dealer_confidence_pct"),
            round_half_away(F.col("country_conf") - F.col("dealer_conf"), 2).alias("confidence_gap_pct"),
            F.col("country_antecedent_baskets").cast("bigint").alias("country_antecedent_baskets"),
            F.col("country_joint_baskets").cast("bigint").alias("country_joint_baskets"),
            F.col("dealer_antecedent_baskets").cast("bigint").alias("dealer_antecedent_baskets"),
            "dealer_joint_baskets",
            F.lit(start).alias("analysis_period_start"),
            F.lit(end).alias("analysis_period_end_exclusive"),
        )
    )


def market_basket_opportunities(basket_gaps: DataFrame, scope: Sequence[str] | None = config.SCOPE) -> DataFrame:
    """In-scope basket gaps, by dealer and then largest gap first (the order is part of the result)."""
    return basket_gaps.filter(in_scope(F.col("region"), scope)).select(*BASKET_COLUMNS).orderBy(
        F.col("dealer_code").asc(), F.col("confidence_gap_pct").desc(),
        F.col("antecedent_category").asc(), F.col("below_benchmark_category").asc(),
    )
