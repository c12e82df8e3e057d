"""Dealer profiles: one nested row per dealer combining its entries in every KPI section."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerpulse.config import SECTIONS
from dealerpulse.functions.frames import with_scalars
from dealerpulse.operators.rollups import ATTRS

# Columns (besides dealer_code) that order a section's rows per dealer; the
# last row in that order (NULL first) gives the dealer's entry.
SECTION_ORDER: dict[str, tuple[str, ...]] = {
    "abc_segmentation": (),
    "mom_decline": ATTRS,
    "yoy_comparison": ATTRS,
    "revenue_yoy": (),
    "customer_trend": ATTRS,
    "comp_customer_count": ATTRS,
    "high_turnover_low_activity": ("country",),
    "sale_revenue_vs_target": ("dealer_name", *ATTRS),
    "purchase_revenue_vs_target": ("dealer_name", *ATTRS),
    "category_mix_benchmark": ("country",),
}
# Sections whose rows are a list per dealer: the entry nests all of them.
NESTED_SECTIONS = {"market_basket_opportunities": ("confidence_gap_pct", "antecedent_category", "below_benchmark_category")}
# Where the dealer's name comes from, first non-NULL wins.
NAME_SOURCES = (
    ("abc_segmentation", "dealer_name"),
    ("sale_revenue_vs_target", "dealer_name"),
    ("purchase_revenue_vs_target", "dealer_name"),
    ("revenue_yoy", "dealer_name"),
    ("market_basket_opportunities", "dealer_master_name"),
)
# Sections a visit brief leaves out.
BRIEF_EXCLUDED = ("comp_customer_count", "market_basket_opportunities", "category_mix_benchmark")


def _known_dealer(df: DataFrame) -> DataFrame:
    code = F.col("dealer_code")
    return df.filter(code.isNotNull() & (F.trim(code) != ""))


def index_by_dealer(kpi: DataFrame, fields: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One ``entry`` struct of ``fields`` per non-blank dealer code, from the
    dealer's last row when rows are ordered by ``order`` ascending, NULL first.

    One ``max_by`` aggregation (partial, map-side); no per-dealer sort.
    """
    rank = F.struct(*[F.col(c) for c in order]) if order else F.lit(0)
    return _known_dealer(kpi).groupBy("dealer_code").agg(
        F.max_by(F.struct(*[F.col(f) for f in fields]), rank).alias("entry")
    )


def _nested_entry(kpi: DataFrame, order: Sequence[str]) -> DataFrame:
    fields = [c for c in kpi.columns if c != "dealer_code"]
    rows = F.struct(*[F.col(c) for c in fields])
    return _known_dealer(kpi).groupBy("dealer_code").agg(
        F.struct(F.sort_array(F.collect_list(F.struct(
            (-F.col(order[0])).alias("k0"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(order[1:], 1)], rows.alias("row")
        ))).alias("items")).alias("entry")
    ).select("dealer_code", F.struct(F.transform("entry.items", lambda x: x["row"]).alias("items")).alias("entry"))


def section_entries(name: str, kpi: DataFrame) -> DataFrame:
    """A section reduced to ``(dealer_code, entry)``."""
    if name in NESTED_SECTIONS:
        return _nested_entry(kpi, NESTED_SECTIONS[name])
    fields = [c for c in kpi.columns if c != "dealer_code"]
    return index_by_dealer(kpi, fields, SECTION_ORDER.get(name, ()))


def declining_counts(mom_long: DataFrame) -> DataFrame:
    """Per dealer of the long decline KPI: its number of flagged categories."""
    return mom_long.groupBy("dealer_code").agg(
        F.count_if(F.col("decline_month_count") >= 2).cast("bigint").alias("declining_categories")
    )


def dealer_profiles(sections: Mapping[str, DataFrame | None], run_date: str,
                    mom_long: DataFrame | None = None) -> DataFrame:
    """One profile per dealer found in any section: ``dealer_code, run_date,
    dealer_name, kpi_sections, kpis``.

    Sections that failed or are missing are skipped.  Entries are combined by
    a union and one ``groupBy`` (an N-way outer join by key without N joins).
    """
    present = [n for n in SECTIONS if sections.get(n) is not None]
    parts = []
    for name in present:
        kpi = sections[name]
        if name == "mom_decline" and mom_long is not None:
            kpi = kpi.join(declining_counts(mom_long), "dealer_code", "left")
        parts.append(section_entries(name, kpi).withColumnRenamed("entry", name))
    if not parts:
        raise ValueError("no KPI section to build profiles from")
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    kpis = combined.groupBy("dealer_code").agg(*[F.first(n, ignorenulls=True).alias(n) for n in present])
    names = [
        F.element_at(F.col(f"{s}.items"), 1)[f] if s in NESTED_SECTIONS else F.col(f"{s}.{f}")
        for s, f in NAME_SOURCES if s in present
    ]
    sections_held = F.array_sort(F.filter(
        F.array(*[F.when(F.col(n).isNotNull(), F.lit(n)) for n in present]), lambda x: x.isNotNull()
    ))
    return kpis.select(
        "dealer_code",
        F.lit(run_date).alias("run_date"),
        (F.coalesce(*names) if names else F.lit(None).cast("string")).alias("dealer_name"),
        sections_held.alias("kpi_sections"),
        F.struct(*[F.col(n) for n in present]).alias("kpis"),
    )


def upsert_profiles(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Whole-row replacement by dealer: new profiles win, dealers absent from the new run keep their row."""
    kept = existing.join(new.select("dealer_code"), "dealer_code", "left_anti")
    return new.unionByName(kept, allowMissingColumns=True)


def _entry_field(section: str, field: str, profiles: DataFrame) -> Column:
    kpis = profiles.schema["kpis"].dataType
    if section not in kpis.fieldNames():
        return F.lit(None)
    if field not in kpis[section].dataType.fieldNames():
        return F.lit(None)
    return F.col(f"kpis.{section}.{field}")


def dealer_overview(profiles: DataFrame) -> DataFrame:
    """Flat per-dealer list drawn from six sections of the profiles, with the total."""
    sections = profiles.schema["kpis"].dataType.fieldNames()

    def field(section: str, name: str, dtype: str) -> Column:
        return _entry_field(section, name, profiles).cast(dtype).alias(name)

    has_mom = F.col("kpis.mom_decline").isNotNull() if "mom_decline" in sections else F.lit(False)
    declining = F.when(has_mom, F.coalesce(_entry_field("mom_decline", "declining_categories", profiles), F.lit(0)))
    flat = profiles.select(
        "dealer_code", "dealer_name", "run_date",
        field("abc_segmentation", "segment", "string"),
        field("abc_segmentation", "ytd_sales_eur", "decimal(18,0)"),
        field("revenue_yoy", "sales_performance_tag", "string"),
        field("revenue_yoy", "sales_growth_decline_pct", "double"),
        field("revenue_yoy", "dealer_health_tag", "string"),
        field("customer_trend", "customer_count_trend", "string"),
        field("high_turnover_low_activity", "dealer_segment", "string"),
        field("high_turnover_low_activity", "turnover_score", "double"),
        field("high_turnover_low_activity", "purchase_risk_level", "string"),
        field("sale_revenue_vs_target", "M1_AchvPct", "double"),
        declining.cast("bigint").alias("declining_categories"),
    )
    return with_scalars(flat, profiles.agg(F.count(F.lit(1)).alias("total_dealers")))


def dealer_lookup(profiles: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Stored profiles of the given dealer codes (exact text match; repeats give one row)."""
    wanted = sorted(set(codes))
    return profiles.filter(F.col("dealer_code").isin(wanted))
