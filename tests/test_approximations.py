"""The approximate queries stay inside their stated error bounds against exact computations."""

from __future__ import annotations

import math
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from dealerpulse.functions.frames import unique_lines
from dealerpulse.operators import quality
from dealerpulse.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_customers_within_bounds(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = read_table(spark, source, "invoice_lines")
    approx = quality.approx_customer_counts(lines)
    exact = unique_lines(lines).filter(F.col("invoice_date").isNotNull()).groupBy(
        "dealer_code", F.trunc("invoice_date", "month").alias("invoice_month")
    ).agg(F.countDistinct("customer_code").alias("exact"), F.count(F.lit(1)).alias("lines"))
    rows = approx.join(exact, ["dealer_code", "invoice_month"], "full_outer").collect()
    assert all(r["exact"] is not None and r["approx_customers"] is not None for r in rows)
    for r in rows:
        assert r["exact_lines"] == r["lines"]
        err = abs(r["approx_customers"] - r["exact"])
        assert err <= (1 if r["exact"] < 20 else 0.05 * r["exact"]), (r["dealer_code"], r["exact"], r["approx_customers"])


def test_customer_estimates_are_computed_one_group_at_a_time(spark, capsys):
    rows = [(f"l{i}", d, date(2026, m, 3), c) for i, (d, m, c) in enumerate(
        [("a", 1, "x"), ("a", 1, "y"), ("a", 1, "x"), ("a", 2, None), (None, 1, "x"), (None, 1, ""), ("b", 1, "x")])]
    lines = spark.createDataFrame([*rows, rows[0]], "line_id string, dealer_code string, invoice_date date, customer_code string")
    counts = quality.approx_customer_counts(lines)
    found = {(r["dealer_code"], r["invoice_month"].month): (r["exact_lines"], r["approx_customers"]) for r in counts.collect()}
    assert found == {("a", 1): (3, 2.0), ("a", 2): (1, 0.0), (None, 1): (2, 2.0), ("b", 1): (1, 1.0)}
    counts.explain()
    plan = capsys.readouterr().out
    assert "Window [approx_count_distinct" in plan and "partial_approx_count_distinct" not in plan
