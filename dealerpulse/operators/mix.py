"""Category mix: each listed category's share of a dealer's sales against its
country's share."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerpulse import config
from dealerpulse.functions.exprs import amount, ratio_pct, round_half_away
from dealerpulse.functions.frames import category_array, category_list, dated_between, listed_label, unique_lines
from dealerpulse.functions.joins import join_null_safe

MIX_FIELDS = ("dealer_mix_pct", "country_benchmark_mix_pct", "gap_pct")


def window_lines(lines: DataFrame, start: date, end: date, columns: list[str], deduplicated: bool = False) -> DataFrame:
    """De-duplicated lines of the window with their listed-category label in ``category``."""
    base = unique_lines(
        dated_between(lines, (start, end)).select("line_id", *columns, "aftersales_category"),
        deduplicated,
    )
    return base.withColumn("category", listed_label(F.col("aftersales_category")))


def build_category_mix(lines: DataFrame, categories: DataFrame, start: date = config.BENCHMARK_START,
                       end: date = config.BENCHMARK_END, deduplicated: bool = False) -> DataFrame:
    """Per (dealer, country) and listed category: dealer share, country share and the gap.

    Each (dealer, country) collects its at most category-list-sized sums into a
    map; exploding the fixed category list over it gives the zero-filled grid
    without a join.  Country shares come from a country x category aggregate
    (small) joined back, not from a window over all dealers of a country.
    """
    cats = category_list(categories)
    base = window_lines(lines, start, end, ["dealer_code", "country", "net_amount", "sales_actual"], deduplicated)
    sums = (
        base.filter(F.col("category").isin([c.label for c in cats]))
        .groupBy("dealer_code", "country", "category")
        .agg(F.sum(amount()).alias("amt"))
    )
    per_pair = sums.groupBy("dealer_code", "country").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "amt"))).alias("amounts"),
        F.sum("amt").alias("total"),
    )
    filled = per_pair.select(
        "dealer_code", "country", "total", F.explode(category_array(cats)).alias("c"), "amounts"
    ).select(
        "dealer_code", "country", "total", F.col("c.category").alias("category"),
        F.coalesce(F.col("amounts")[F.col("c.category")], F.lit(0).cast("decimal(28,2)")).alias("amt"),
    )
    country_cat = filled.groupBy("country", "category").agg(F.sum("amt").alias("c_amt"))
    country = country_cat.withColumn("c_total", F.sum("c_amt").over(Window.partitionBy("country")))
    shares = join_null_safe(filled, country, ["country", "category"])
    dealer_share = ratio_pct(F.col("amt"), F.col("total"))
    country_share = ratio_pct(F.col("c_amt"), F.col("c_total"))
    return shares.select(
        "dealer_code", "country", F.col("category").alias("aftersales_category"),
        round_half_away(dealer_share, 2).alias("dealer_mix_pct"),
        round_half_away(country_share, 2).alias("country_benchmark_mix_pct"),
        round_half_away(country_share - dealer_share, 2).alias("gap_pct"),
    )


def category_mix_benchmark(mix: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per (dealer, country) with a struct of the three mix figures for every listed category."""
    cats = category_list(categories)
    fields = F.struct(*[F.col(f) for f in MIX_FIELDS])
    wide = mix.groupBy("dealer_code", "country").agg(*[
        F.first(F.when(F.col("aftersales_category") == c.label, fields), ignorenulls=True).alias(c.column_name.lower())
        for c in cats
    ])
    return wide.orderBy(F.col("dealer_code").asc(), F.col("country").asc())
