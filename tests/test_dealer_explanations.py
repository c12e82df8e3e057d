"""Queries that explain a dealer's figures, on small made-up tables with worked-out results."""

from __future__ import annotations

import json
import random
from datetime import date
from statistics import median

import builders as b
import pytest
from pyspark.sql import functions as F

from dealerpulse import jobs
from dealerpulse.functions.frames import row_numbers
from dealerpulse.functions.months import add_months
from dealerpulse.operators import balance, customers, decline, history, outliers, reach, scorecard


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_decline_history_equals_each_date_run_alone(spark, odd):
    lines, categories = (jobs._t(spark, odd, name) for name in ("invoice_lines", "categories"))
    history = decline.category_decline_history(lines, categories, scope=None).cache()
    assert history.select("as_of").distinct().count() == 29
    columns = ["dealer_code", "category", "decline_month_count", "avg_decline_pct"]
    for as_of in (date(2024, 5, 1), date(2025, 3, 1), date(2026, 9, 1)):
        alone = decline.mom_decline_long(lines, categories, as_of, None)
        assert rows(history.where(F.col("as_of") == F.lit(as_of)), *columns) == rows(alone, *columns)


def test_decline_runs_count_consecutive_dates_with_rows(spark):
    amounts = [9, 8, 7, 7, 9, 8, 7, 6]  # January to August: declining dates are May, August and September
    lines = [{"invoice_date": date(2026, i + 1, 5), "net_amount": a} for i, a in enumerate(amounts)]
    lines += [{"dealer_code": "D2", "invoice_date": date(2026, m, 5), "net_amount": 10 - m} for m in (1, 2, 3)]  # silent from April on
    found = decline.category_decline_history(b.lines(spark, lines), b.categories(spark), date(2026, 5, 1), date(2026, 9, 1), None)
    runs = rows(found.where("category = 'Brake Systems'"), "dealer_code", "as_of", "in_decline", "months_in_decline")
    d1 = [(True, 1), (False, 0), (False, 0), (True, 1), (True, 2)]
    d2 = [(True, 1), (True, 2)]  # no row in July: none of the three months before has a line
    assert runs == [("D1", date(2026, 5 + i, 1), *r) for i, r in enumerate(d1)] + [("D2", date(2026, 5 + i, 1), *r) for i, r in enumerate(d2)]


def test_medians_equal_sorting_whatever_the_skew(spark):
    rng = random.Random(4)
    values = {"hot": [rng.choice([7, 9999, 10_000, rng.randint(1, 10**rng.randint(1, 12))]) for _ in range(20_001)], None: [5, 2**62], "one": [3], "pair": [2047, 2048], "": [1, 1, 4, 9]}
    table = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    found = {r["k"]: r["median_x2"] for r in outliers.exact_medians(table, "k", "v").collect()}
    expected = {k: sum(sorted(vs)[i] for i in ((len(vs) - 1) // 2, len(vs) // 2)) for k, vs in values.items()}
    assert found == expected and expected["hot"] == 2 * median(values["hot"])


def test_oversized_lines_keep_undated_and_returned_ones(spark):
    lines = [{"net_amount": 1}, {"net_amount": 1}, {"net_amount": 100}, {"net_amount": "100.01"}, {"net_amount": -500}, {"net_amount": 700, "invoice_date": None},
             {"net_amount": 0}, {"net_amount": 1}, {"net_amount": 1}, {"dealer_code": "D2", "net_amount": 900}, {"net_amount": 1}, {"net_amount": 1}]
    found = rows(outliers.oversized_lines(b.lines(spark, lines)), "line_id", "typical_amount", "month_sales", "month_sales_without")
    sales, without = b.money("-293.99"), b.money(106)
    assert found == [(10, 1.0, b.money(900), b.money(0)), (4, 1.0, sales, without), (5, 1.0, sales, without), (6, 1.0, None, None)]


@pytest.mark.parametrize("merge_small_ranges", ["true", "false"])
def test_row_numbers_spread_a_hot_key_with_equal_values(spark, merge_small_ranges):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, merge_small_ranges)
    try:
        df = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, "hot").otherwise(F.when(F.col("id") % 20 > 0, "cold")).alias("k"), F.lit(1).alias("v"), F.col("id").cast("string").alias("t"))
        numbered = row_numbers(df, ["k"], [F.col("v").desc(), F.col("t").asc()]).collect()
        ranges = df.repartitionByRange(F.col("k"), F.col("v").desc(), F.col("t").asc()).where("k = 'hot'").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set(setting, before)
    for key in ("hot", "cold", None):
        own = [r for r in numbered if r["k"] == key]
        assert [r["t"] for r in sorted(own, key=lambda r: r["rank"])] == sorted(r["t"] for r in own)
        assert sorted(r["rank"] for r in own) == list(range(1, len(own) + 1))
    assert ranges > 4 or merge_small_ranges == "true"


def test_lost_customers_by_their_latest_line(spark):
    line = lambda customer, day, amount=10, **more: {"customer_code": customer, "invoice_date": day, "net_amount": amount, **more}
    lines = [line("gone", date(2025, 6, 1)), line("gone", date(2026, 5, 31), 30), line("gone", date(2026, 5, 1), 5), line("older", date(2025, 5, 31)),
             line("back", date(2026, 1, 1)), line("back", date(2026, 9, 2)), line("also", date(2026, 1, 1), 45), line(" ", date(2026, 1, 1), 100), line(None, date(2026, 1, 2), 0),
             line("Also", date(2026, 1, 1), 45)]
    found = customers.lost_customers(b.lines(spark, [*lines, {**lines[0], "line_id": 1}]))
    assert rows(found, "value_rank", "customer_code", "last_invoice_date", "active_months", "sales", "dealer_share_pct") == [
        (1, "Also", date(2026, 1, 1), 1, b.money(45), 100 * 45 / 245), (2, "also", date(2026, 1, 1), 1, b.money(45), 100 * 45 / 245),
        (3, "gone", date(2026, 5, 31), 2, b.money(45), 100 * 45 / 245)]


def test_purchases_against_sales_count_silent_months_as_zero(spark):
    lines = [{"invoice_date": date(2026, m, 1), "net_amount": 10, "dealer_landing_price": p} for m, p in ((1, 10), (2, 10), (3, 10), (4, 10), (6, 10), (8, 1))]
    found = rows(balance.purchase_sellout_ratio(b.lines(spark, lines)), "month", "purchases", "ratio_3m", "purchase_change_pct", "restocking_risk")
    assert [r[0] for r in found] == [add_months(date(2026, 1, 1), i) for i in range(8)]
    assert found[4] == (date(2026, 5, 1), b.money(0), 1.0, None, False) and found[5][3] == 100.0 * (20 - 30) / 30
    assert found[7][2:] == (11 / 20, 100.0 * (11 - 20) / 20, True)


def test_reconciliation_leaves_the_absent_side_null(spark):
    lines = b.lines(spark, [{"net_amount": 50, "dealer_landing_price": 0}, {"invoice_date": date(2026, 7, 1), "net_amount": 5}])
    monthly = b.monthly(spark, [{"sales_actual_MTD": 40, "purchase_actual_MTD": 3}, {"sales_actual_MTD": 45}, {"month": 6, "sales_actual_MTD": None}, {"month": 13}, {"month": None}])
    found = rows(balance.sales_reconciliation(lines, monthly), "month", "status", "invoiced_sales", "reported_sales", "sales_gap", "sales_gap_pct", "purchases_gap_pct")
    assert found == [(date(2026, 6, 1), "reports_only", None, None, None, None, None), (date(2026, 7, 1), "invoices_only", b.money(5), None, None, None, None),
                     (date(2026, 8, 1), "both", b.money(50), b.money(45), b.money(-5), -10.0, None)]


def test_scorecard_tells_null_regions_from_subtotals(spark):
    monthly = b.monthly(spark, [{"dealer_code": d, "year": y, "sales_actual_MTD": a, "sales_target_MTD": t} for d, y, a, t in
                                (("A", 2025, 100, None), ("A", 2026, 150, 100), ("B", 2026, 50, None), ("C", 2026, None, 70), ("C", 2025, 10, 10))])
    dealers = b.master(spark, [{"dealer_code": "A"}, {"dealer_code": "B", "region": None}])
    found = scorecard.region_scorecard(monthly, dealers).where("month = '2026-08-01'")
    assert rows(found, "level", "country", "region", "dealers", "sales_actual", "sales_achievement_pct", "sales_yoy_pct") == sorted([
        ("region", "C1", "R1", 1, b.money(150), 150.0, 50.0), ("region", "C1", None, 1, b.money(50), None, None), ("region", None, None, 1, None, None, None),
        ("country", "C1", None, 2, b.money(200), 150.0, 50.0), ("country", None, None, 1, None, None, None), ("all", None, None, 3, b.money(200), 150.0, 50.0)], key=str)


def test_every_dated_line_finds_one_period(spark, odd):
    lines = jobs._t(spark, odd, "invoice_lines").where("invoice_date is not null").dropDuplicates(["line_id"])
    periods = history.dealer_attribute_history(lines).cache()
    assert periods.agg(F.sum("lines")).first()[0] == lines.count()
    within = (F.col("invoice_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("invoice_date") <= F.col("valid_to")))
    matches = lines.join(periods.select("dealer_code", "valid_from", "valid_to"), "dealer_code").where(within).groupBy("line_id").count()
    assert (matches.where("count = 1").count(), matches.where("count > 1").count()) == (lines.count(), 0)
    placed = history.attributes_at(lines.select("dealer_code", "invoice_date", "line_id"), periods)
    assert placed.count() == lines.count() and placed.where("attrs is null").count() == 0


def test_reach_is_close_to_exact_counts(spark):
    rng = random.Random(2)
    rows_ = [("A" if i % 9 else None, "hot" if i % 5 else f"D{i % 40}", add_months(date(2024, 1, 1), rng.randint(0, 33)), rng.choice([None, " ", *[f"k{rng.randint(0, 30_000)}"] * 20])) for i in range(60_000)]
    rows_ = [r for r in rows_ if not (r[1] == "D0" and r[2] > date(2024, 3, 1))]  # silent from April 2024 on
    lines = spark.createDataFrame(rows_ + rows_[:500], "country string, dealer_code string, invoice_date date, customer_code string")
    summaries = reach.customer_summaries(lines).cache()
    found = {(r["level"], r["country"], r["dealer_code"], r["month"]): r["approx_customers"] for r in reach.customer_reach(summaries).collect()}
    customers_of: dict = {}
    for country, dealer, month, customer in rows_:
        if customer and customer.strip():
            for group in (("dealer", None, dealer), ("country", country, None)):
                customers_of.setdefault(group, {}).setdefault(month, set()).add(customer)
    expected = {}
    for group, months in customers_of.items():
        for i in range(32):
            month = add_months(date(2024, 1, 1), i)
            if month >= min(months):
                expected[*group, month] = len(set().union(*(months.get(add_months(month, -j), set()) for j in range(12))))
    assert found.keys() == expected.keys() and expected["dealer", None, "D0", date(2026, 8, 1)] == 0
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in expected.items())
    half_year = {r["dealer_code"]: r["approx_customers"] for r in reach.customers_between(summaries, date(2025, 1, 1), date(2025, 6, 30)).where("level = 'dealer'").collect()}
    exact = len(set().union(*(customers_of["dealer", None, "hot"][add_months(date(2025, 1, 1), i)] for i in range(6))))
    assert abs(half_year["hot"] - exact) <= 0.05 * exact
