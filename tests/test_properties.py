"""Properties that hold whatever the data: invariance to partitioning, tile sizes, shares, idempotence."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from dealerpulse import jobs
from dealerpulse.operators import decline, profiles, segmentation, yoy
from dealerpulse.sources.tables import read_table
from oracle import rows_of


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines = read_table(spark, sf001, "invoice_lines")
    cats = read_table(spark, sf001, "categories")
    shuffled = lines.repartition(13, F.rand(7))
    for fn in (lambda l: decline.mom_decline_long(l, cats), lambda l: yoy.comp_customer_count(l),
               lambda l: decline.customer_trend(l)):
        a, b = rows_of(fn(lines)), rows_of(fn(shuffled))
        assert sorted(a[1], key=str) == sorted(b[1], key=str)


def test_tiles_differ_by_at_most_one(spark, sf001):
    abc = segmentation.abc_segmentation(read_table(spark, sf001, "dealer_month"), read_table(spark, sf001, "dealer_master"),
                                        scope=None)
    sizes = Counter(r["quantile"] for r in abc.collect())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sizes[1] >= sizes[2] >= sizes[3]


def test_mix_shares_sum_to_hundred(spark, sf001):
    mix = jobs.build_category_mix(spark, sf001)
    sums = mix.groupBy("dealer_code", "country").agg(F.sum("dealer_mix_pct").alias("s")).collect()
    assert all(abs(r["s"] - 100.0) < 0.2 for r in sums if r["s"] is not None)


def test_joint_baskets_never_exceed_antecedents(spark, sf001):
    gaps = jobs.build_basket_gaps(spark, sf001)
    assert gaps.filter("dealer_joint_baskets > dealer_antecedent_baskets OR "
                       "country_joint_baskets > country_antecedent_baskets").count() == 0


def test_profile_upsert_is_idempotent(spark):
    old = spark.createDataFrame([("A", "r0", "a", ["x"]), ("B", "r0", "b", ["x"])],
                                "dealer_code string, run_date string, dealer_name string, kpi_sections array<string>")
    new = spark.createDataFrame([("B", "r1", "b2", ["y"]), ("C", "r1", "c", ["y"])], old.schema)
    once = profiles.upsert_profiles(old, new)
    twice = profiles.upsert_profiles(once, new)
    assert sorted(rows_of(once)[1]) == sorted(rows_of(twice)[1])
    assert {r["dealer_code"]: r["run_date"] for r in once.collect()} == {"A": "r0", "B": "r1", "C": "r1"}


def test_profiles_cover_every_section_dealer(spark, sf001):
    prof = jobs.dealer_profiles(spark, sf001)
    assert prof.groupBy("dealer_code").count().filter("count > 1").count() == 0
    trend = jobs.customer_trend(spark, sf001).select("dealer_code").distinct()
    assert trend.join(prof, "dealer_code", "left_anti").count() == 0
    with_trend = prof.filter(F.array_contains("kpi_sections", "customer_trend")).count()
    assert with_trend == trend.count()


def test_validated_lines_prune_months_and_give_the_same_kpis(spark, sf001, tmp_path):
    import io
    import contextlib
    from dealerpulse.plans.kpi_run import KpiRun
    from dealerpulse.sources.tables import load_sales_tables

    work = str(tmp_path / "validated")
    jobs.invoice_load_validation(spark, sf001, work).count()
    raw = KpiRun(load_sales_tables(spark, sf001))
    clean = KpiRun(load_sales_tables(spark, sf001, validated_root=work))
    assert clean.dedup
    for name in ("mom_decline", "customer_trend", "comp_customer_count", "high_turnover_low_activity",
                 "category_mix_benchmark", "yoy_comparison"):
        a, b = rows_of(raw.section(name)), rows_of(clean.section(name))
        assert sorted(a[1], key=str) == sorted(b[1], key=str), name
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        clean.section("customer_trend").explain("formatted")
    assert "PartitionFilters: [isnotnull(invoice_month#" in buf.getvalue() or "invoice_month >=" in buf.getvalue()
