"""Turnover and activity KPIs.

``high_turnover_low_activity`` compares the current month with a five-month
baseline per (country, dealer) and derives six action tags;
``turnover_recency_flag`` is the simpler rule of turnover above the country
mean combined with few or stale invoices.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerpulse import config
from dealerpulse.functions.exprs import amount, in_scope, money, purchase_amount, round_half_away
from dealerpulse.functions.frames import dated_between, unique_lines
from dealerpulse.functions.joins import join_null_safe
from dealerpulse.functions.months import add_months, month_start
from dealerpulse.operators.rollups import LATEST_ATTRS, dealer_latest_attrs

# Month abbreviations used in month labels such as "Aug-2026".
MONTH_ABBR = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
SHORT = "Data <= 3 Months Available"
NO_COMMENT = "Cannot Comment"

TAG_COLUMNS = (
    "turnover_tag", "activity_tag", "invoice_momentum_tag", "dealer_segment", "ai_opportunity_tag",
    "purchase_risk_level",
)


def month_label(d: date) -> str:
    return f"{MONTH_ABBR[d.month - 1]}-{d.year}"


def turnover_anchor(lines: DataFrame) -> date:
    """The current month of the turnover KPI: the month before the month of the latest invoice date.

    A one-column global ``max``; the scalar then becomes a literal so that the
    main query's date range reaches the scan.
    """
    latest = lines.agg(F.max("invoice_date")).first()[0]
    if latest is None:
        raise ValueError("no dated invoice line: the turnover month is undefined")
    return add_months(month_start(latest), -1)


def turnover_tags(s: Column, p: Column, i: Column, history: Column) -> list[Column]:
    """The six tags from turnover score ``s``, purchase growth ``p``, invoice growth ``i``.

    The first matching rule wins; three or fewer history months short-circuit.
    """
    short = history <= 3
    turnover = F.when(short, SHORT).when(s.isNull(), NO_COMMENT).when(s > 5, "High Turnover").otherwise("Low Turnover")
    activity = (
        F.when(short, SHORT).when(p.isNull(), NO_COMMENT)
        .when(p < -15, "Low Activity").when(p > 15, "High Activity").otherwise("Stable Activity")
    )
    momentum = (
        F.when(short, SHORT).when(i.isNull(), NO_COMMENT)
        .when(i > 10, "High Invoice Momentum").when(i < -10, "Low Invoice Momentum")
        .otherwise("Stable Invoice Momentum")
    )
    segment = (
        F.when(short, SHORT)
        .when(s.isNull() | p.isNull(), NO_COMMENT + " - Historical Average Is Zero")
        .otherwise(F.concat(
            F.when(s > 5, "High Turnover").otherwise("Low Turnover"),
            F.when(p < -15, ", Low Activity").otherwise(", High Activity"),
        ))
    )
    opportunity = (
        F.when(short, SHORT).when(s.isNull() | p.isNull(), NO_COMMENT)
        .when(s > 5, F.when(p < -15, "Replenishment Opportunity").otherwise("Growth Opportunity"))
        .otherwise(F.when(p < -15, "Dealer At Risk").otherwise("Sell-Out Improvement Opportunity"))
    )
    risk = (
        F.when(short, NO_COMMENT).when(p.isNull(), NO_COMMENT)
        .when(p <= -40, "Critical").when(p <= -25, "High").when(p < -15, "Medium").otherwise("Normal")
    )
    return [turnover.alias(TAG_COLUMNS[0]), activity.alias(TAG_COLUMNS[1]), momentum.alias(TAG_COLUMNS[2]),
            segment.alias(TAG_COLUMNS[3]), opportunity.alias(TAG_COLUMNS[4]), risk.alias(TAG_COLUMNS[5])]


def _dec1_text(col: Column) -> Column:
    """Exact decimal rounding to one place, as text ('12.0')."""
    return F.round(col.cast("decimal(38,2)"), 1).cast("decimal(38,1)").cast("string")


def high_turnover_low_activity(lines: DataFrame, scope: Sequence[str] | None = config.SCOPE,
                               current: date | None = None, deduplicated: bool = False,
                               latest_attrs: DataFrame | None = None) -> DataFrame:
    """Current-month sales, purchases and invoices per (country, dealer) against
    the average of the five previous months that have lines, a turnover score
    and six tags.  ``current`` defaults to the data-driven anchor."""
    if current is None:
        current = turnover_anchor(lines)
    history = [add_months(current, -k) for k in (5, 4, 3, 2, 1)]
    base = unique_lines(
        dated_between(lines, (history[0], add_months(current, 1))).select(
            "line_id", "country", "dealer_code", "invoice_date", "invoice_number",
            "net_amount", "sales_actual", "dealer_landing_price", "purchase_actual",
        ),
        deduplicated,
    )
    monthly = (
        base.withColumn("month", F.trunc("invoice_date", "month"))
        .groupBy("country", "dealer_code", "month")
        .agg(
            F.sum(purchase_amount()).alias("p"),
            F.sum(amount()).alias("s"),
            F.countDistinct("invoice_number").alias("i"),
        )
    )
    is_cur = F.col("month") == F.lit(current)
    in_hist = F.col("month") < F.lit(current)
    aggs = [
        F.max(F.when(is_cur, F.col("p"))).alias("cur_p"),
        F.max(F.when(is_cur, F.col("s"))).alias("cur_s"),
        F.max(F.when(is_cur, F.col("i"))).alias("cur_i"),
        F.count(F.when(in_hist, 1)).alias("n_hist"),
        F.sum(F.when(in_hist, F.col("p"))).alias("sum_p"),
        F.sum(F.when(in_hist, F.col("s"))).alias("sum_s"),
        F.sum(F.when(in_hist, F.col("i"))).alias("sum_i"),
    ]
    for k, h in enumerate(history):
        at = F.col("month") == F.lit(h)
        aggs += [F.max(F.when(at, F.col(m))).alias(f"{m}{k}") for m in ("p", "s", "i")]
    per_key = monthly.groupBy("country", "dealer_code").agg(*aggs).filter(F.col("cur_i").isNotNull())

    def avg(total: str) -> Column:
        return F.when(F.col("n_hist") > 0, F.col(total).cast("double") / F.col("n_hist").cast("double"))

    def growth(cur: str, baseline: Column) -> Column:
        return F.when(baseline > 0, (F.col(cur).cast("double") - baseline) / baseline * F.lit(100.0))

    avg_p, avg_s, avg_i = avg("sum_p"), avg("sum_s"), avg("sum_i")
    scored = per_key.select(
        "*",
        avg_p.alias("avg_p"), avg_s.alias("avg_s"), avg_i.alias("avg_i"),
        growth("cur_p", avg_p).alias("g_p"), growth("cur_s", avg_s).alias("g_s"), growth("cur_i", avg_i).alias("g_i"),
    ).withColumn("score", F.lit(0.8) * F.col("g_s") + F.lit(0.2) * F.col("g_i"))
    if latest_attrs is None:
        latest_attrs = dealer_latest_attrs(lines)
    attrs = latest_attrs.select(
        F.col("country").alias("la_country"), F.col("dealer_code").alias("la_dealer"), *LATEST_ATTRS
    )
    joined = scored.join(
        attrs,
        (F.col("dealer_code") == F.col("la_dealer")) & F.col("country").eqNullSafe(F.col("la_country")),
        "left",
    ).drop("la_country", "la_dealer")

    def series(metric: str) -> Column:
        return F.concat_ws(", ", *[_dec1_text(F.coalesce(F.col(f"{metric}{k}"), F.lit(0))) for k in range(5)])

    def r1(c: Column) -> Column:
        return round_half_away(c, 1)

    return joined.filter(in_scope(F.col("region"), scope)).select(
        "country", "dealer_code", *LATEST_ATTRS,
        F.lit(current).alias("current_reporting_month"),
        F.lit(month_label(current)).alias("current_month_name"),
        F.lit(", ".join(month_label(h) for h in history)).alias("historical_month_sequence"),
        series("p").alias("historical_purchase_values"),
        r1(F.col("avg_p")).alias("dealer_avg_monthly_purchase_value"),
        F.round("cur_p", 1).cast("double").alias("current_month_purchase_value"),
        r1(F.col("g_p")).alias("purchase_growth_pct"),
        series("s").alias("historical_sales_values"),
        r1(F.col("avg_s")).alias("dealer_avg_monthly_sales_revenue"),
        F.round("cur_s", 1).cast("double").alias("current_month_sales_revenue"),
        r1(F.col("g_s")).alias("sales_growth_pct"),
        series("i").alias("historical_invoice_counts"),
        r1(F.col("avg_i")).alias("dealer_avg_monthly_sales_invoice_count"),
        F.col("cur_i").cast("double").alias("current_month_sales_invoice_count"),
        r1(F.col("g_i")).alias("invoice_growth_pct"),
        r1(F.col("score")).alias("turnover_score"),
        F.col("n_hist").cast("bigint").alias("historical_months_available"),
        *turnover_tags(F.col("score"), F.col("g_p"), F.col("g_i"), F.col("n_hist")),
    )


def turnover_activity_tags(turnover: DataFrame) -> DataFrame:
    """The key and six tags of ``high_turnover_low_activity``'s rows."""
    return turnover.select("country", "dealer_code", *TAG_COLUMNS)


def turnover_recency_flag(lines: DataFrame, start: date = date(2026, 6, 1), end: date = date(2026, 9, 1),
                          ref_date: date = date(2026, 8, 31), deduplicated: bool = False) -> DataFrame:
    """Dealers with turnover above their country's mean and few (< 2) or stale (> 30 days) invoices.

    The country mean is aggregated from dealer-grain rows and joined back.
    """
    base = unique_lines(
        dated_between(lines, (start, end)).select(
            "line_id", "country", "dealer_code", "invoice_date", "invoice_number", "net_amount"
        ),
        deduplicated,
    )
    per_dealer = base.groupBy("country", "dealer_code").agg(
        money(F.coalesce(F.sum("net_amount"), F.lit(0))).alias("turnover"),
        F.countDistinct("invoice_number").alias("invoice_count"),
        F.max("invoice_date").alias("last_date"),
    )
    mean = F.sum("turnover").cast("double") / F.count(F.lit(1)).cast("double")
    with_mean = join_null_safe(per_dealer, per_dealer.groupBy("country").agg(mean.alias("avg_turnover")), ["country"])
    return with_mean.select(
        "country", "dealer_code", "turnover", "invoice_count",
        F.datediff(F.lit(ref_date), F.col("last_date")).cast("int").alias("recency_days"),
        "avg_turnover",
    ).select(
        "*",
        (F.col("turnover").cast("double") > F.col("avg_turnover")).alias("high_turnover"),
        ((F.col("invoice_count") < 2) | (F.col("recency_days") > 30)).alias("low_activity"),
    ).withColumn("flag", F.col("high_turnover") & F.col("low_activity"))
