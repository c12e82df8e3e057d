"""Year-over-year KPIs: category sales, revenue and customer counts of M1
against the same month a year earlier."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerpulse import config
from dealerpulse.functions.exprs import amount, health_tag, in_scope, money, ratio_pct, round_half_away
from dealerpulse.functions.frames import category_list, dated_between, listed_label, ntile_by, unique_lines
from dealerpulse.functions.months import Months, add_months, month_start
from dealerpulse.operators.rollups import ATTRS, attribute_sets, master_attrs


def _period(date_col: Column, months: Months) -> Column:
    in_m1 = (date_col >= F.lit(months.start(1))) & (date_col < F.lit(months.end(1)))
    in_ly = (date_col >= F.lit(months.ly_start)) & (date_col < F.lit(months.ly_end))
    return F.when(in_m1, "cy").when(in_ly, "ly")


def _m1_or_ly(lines: DataFrame, months: Months) -> DataFrame:
    return dated_between(lines, (months.start(1), months.end(1)), (months.ly_start, months.ly_end))


def yoy_comparison(lines: DataFrame, categories: DataFrame, as_of: date = config.AS_OF,
                   scope: Sequence[str] | None = config.SCOPE, deduplicated: bool = False,
                   attr_sets: DataFrame | None = None) -> DataFrame:
    """Per dealer attribute set and listed category: M1 sales, LY sales and the YoY %.

    Rows are every attribute set ever seen (inactive dealers show zeros).
    NULL and blank labels count as ``Unknown``; the stored text ``Unknown`` does
    not.  The fact is aggregated long (one sum per set, category and period);
    the 81 output columns are pivoted from that small result, and the zero
    rows are unioned in before the pivot so no null-key join is needed.
    """
    cats = category_list(categories)
    months = Months(as_of)
    base = unique_lines(
        _m1_or_ly(lines, months).select(
            "line_id", "dealer_code", *ATTRS, "invoice_date", "aftersales_category", "net_amount", "sales_actual"
        ),
        deduplicated,
    )
    long = (
        base.withColumn("period", _period(F.col("invoice_date"), months))
        .withColumn("category", listed_label(F.col("aftersales_category"), unknown_takes_literal=False))
        .filter(F.col("category").isin([c.label for c in cats]))
        .groupBy("dealer_code", *ATTRS, "category", "period")
        .agg(F.sum(amount()).alias("amt"))
    )
    if attr_sets is None:
        attr_sets = attribute_sets(lines)
    zeros = attr_sets.select(
        "dealer_code", *ATTRS,
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("period"),
        F.lit(None).cast("decimal(28,2)").alias("amt"),
    )
    aggs = []
    for c in cats:
        for period, suffix in (("cy", ""), ("ly", "_LY")):
            hit = (F.col("category") == c.label) & (F.col("period") == period)
            aggs.append(money(F.coalesce(F.sum(F.when(hit, F.col("amt"))), F.lit(0))).alias(c.column_name + suffix))
    wide = long.unionByName(zeros).groupBy("dealer_code", *ATTRS).agg(*aggs).filter(in_scope(F.col("region"), scope))
    out = []
    for c in cats:
        cy, ly = F.col(c.column_name), F.col(c.column_name + "_LY")
        out += [cy, ly, round_half_away(ratio_pct(cy - ly, ly), 2).alias(c.column_name + "_YOY_PCT")]
    return wide.select("dealer_code", *ATTRS, *out)


def revenue_yoy_range(monthly: DataFrame, dealers: DataFrame, as_ofs: Sequence[date],
                      scope: Sequence[str] | None = config.SCOPE) -> DataFrame:
    """``revenue_yoy`` for several reporting dates at once, with an ``as_of`` column.

    Each monthly row feeds at most two reporting dates (as their M1 and as
    their LY month), so one explode and one aggregation cover the whole range;
    tiers are ranked within each ``as_of``.
    """
    starts = sorted({month_start(a) for a in as_ofs})
    index = F.col("year") * 12 + F.col("month") - 1
    first, last = starts[0].year * 12 + starts[0].month - 1, starts[-1].year * 12 + starts[-1].month - 1
    mtd = F.coalesce(F.col("sales_actual_MTD"), F.lit(0)).cast("decimal(18,2)")
    feeds = monthly.select(
        "dealer_code",
        F.explode(F.array(
            F.struct((index + 1).alias("a"), mtd.alias("cy"), F.lit(0).cast("decimal(18,2)").alias("ly")),
            F.struct((index + 13).alias("a"), F.lit(0).cast("decimal(18,2)").alias("cy"), mtd.alias("ly")),
        )).alias("f"),
    ).select("dealer_code", "f.*").filter(F.col("a").isin([s.year * 12 + s.month - 1 for s in starts]))
    grid = monthly.select("dealer_code").distinct().select(
        "dealer_code", F.explode(F.array(*[F.lit(s.year * 12 + s.month - 1) for s in starts])).alias("a"),
        F.lit(0).cast("decimal(18,2)").alias("cy"), F.lit(0).cast("decimal(18,2)").alias("ly"),
    )
    sums = feeds.unionByName(grid).groupBy("a", "dealer_code").agg(F.sum("cy").alias("cy"), F.sum("ly").alias("ly"))
    as_of = F.make_date((F.col("a") / 12).cast("int"), (F.col("a") % 12 + 1).cast("int"), F.lit(1))
    pct = round_half_away(ratio_pct(F.col("cy") - F.col("ly"), F.col("ly")), 1)
    scored = (
        sums.filter((F.col("a") >= first) & (F.col("a") <= last))
        .withColumn("as_of", as_of)
        .join(master_attrs(dealers), "dealer_code", "left")
        .withColumn("pct", pct)
    )
    tiered = ntile_by(scored, 3, F.coalesce(F.col("pct"), F.lit(-999999.0)), descending=False,
                      tie_break=[F.col("dealer_code").asc()], partition=["as_of", "country"])
    return tiered.filter(in_scope(F.col("region"), scope)).select(
        "as_of", "dealer_code", "dealer_name", "country", "region", "dealer_city",
        F.month(F.add_months(F.col("as_of"), -1)).cast("int").alias("comparison_month"),
        F.round("cy", 0).cast("decimal(18,0)").alias("current_year_sales_eur"),
        F.round("ly", 0).cast("decimal(18,0)").alias("last_year_sales_eur"),
        F.round(F.col("cy") - F.col("ly"), 0).cast("decimal(18,0)").alias("sales_gap_eur"),
        F.col("pct").alias("sales_growth_decline_pct"),
        F.when(F.col("cy") > F.col("ly"), "Growth").when(F.col("cy") < F.col("ly"), "Decline").otherwise("Flat")
        .alias("sales_performance_tag"),
        health_tag(F.col("tile")).alias("dealer_health_tag"),
    )


def revenue_yoy(monthly: DataFrame, dealers: DataFrame, as_of: date = config.AS_OF,
                scope: Sequence[str] | None = config.SCOPE) -> DataFrame:
    """Per dealer of the monthly table: M1 sales against LY, direction and a health tier.

    The tier ranks the rounded growth within the master country (NULL as
    -999999) before the region filter, so tiers do not depend on the scope.
    """
    return revenue_yoy_range(monthly, dealers, [as_of], scope).drop("as_of")


def monthly_kpi_backfill(monthly: DataFrame, dealers: DataFrame, first_as_of: date, last_as_of: date,
                         scope: Sequence[str] | None = config.SCOPE) -> DataFrame:
    """``revenue_yoy`` for every month start from ``first_as_of`` to ``last_as_of`` inclusive."""
    dates, d = [], month_start(first_as_of)
    while d <= last_as_of:
        dates.append(d)
        d = add_months(d, 1)
    return revenue_yoy_range(monthly, dealers, dates, scope)


def comp_customer_count(lines: DataFrame, as_of: date = config.AS_OF, scope: Sequence[str] | None = config.SCOPE,
                        deduplicated: bool = False, attr_sets: DataFrame | None = None) -> DataFrame:
    """Per dealer attribute set: distinct customers of the dealer in M1 and LY,
    growth and a health tier within the row's country (ranked before the scope filter)."""
    months = Months(as_of)
    # Copies of a line change no distinct count, so they stay.
    base = _m1_or_ly(lines, months).select("dealer_code", "customer_code", _period(F.col("invoice_date"), months).alias("period"))
    per_period = base.groupBy("dealer_code", "period").agg(F.countDistinct("customer_code").alias("n"))
    counts = per_period.groupBy("dealer_code").agg(
        F.max(F.when(F.col("period") == "cy", F.col("n"))).alias("cy"),
        F.max(F.when(F.col("period") == "ly", F.col("n"))).alias("ly"),
    )
    if attr_sets is None:
        attr_sets = attribute_sets(lines)
    cy = F.coalesce(F.col("cy"), F.lit(0)).cast("bigint")
    ly = F.coalesce(F.col("ly"), F.lit(0)).cast("bigint")
    rows = attr_sets.join(counts, "dealer_code", "left").select(
        "dealer_code", *ATTRS, cy.alias("current_month_customer_count"), ly.alias("last_year_same_month_customer_count")
    )
    cyc, lyc = F.col("current_month_customer_count"), F.col("last_year_same_month_customer_count")
    growth = F.when(lyc > 0, round_half_away(ratio_pct(cyc - lyc, lyc), 2))
    ties = [F.col("dealer_code").asc()] + [F.col(a).asc_nulls_first() for a in ATTRS]
    tiered = ntile_by(rows.withColumn("growth_degrowth_pct", growth), 3,
                      F.coalesce(F.col("growth_degrowth_pct"), F.lit(-999999.0)), descending=False,
                      tie_break=ties, partition=["country"])
    return (
        tiered.withColumn("customer_growth_health_tag", health_tag(F.col("tile")))
        .filter(in_scope(F.col("region"), scope))
        .select("dealer_code", *ATTRS, "current_month_customer_count", "last_year_same_month_customer_count",
                "growth_degrowth_pct", "customer_growth_health_tag")
    )
