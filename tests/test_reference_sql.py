"""Every query with reference SQL equals DuckDB running that SQL over the same tables."""

from __future__ import annotations

import pytest

from dealerpulse import jobs
from oracle import SQL_ROOT, assert_same

NAMES = sorted(p.stem for p in SQL_ROOT.rglob("*.sql"))
CORE = ["abc_segmentation", "mom_decline_long", "revenue_yoy", "customer_trend", "comp_customer_count",
        "high_turnover_low_activity", "sale_revenue_vs_target", "purchase_revenue_vs_target", "build_basket_gaps",
        "build_category_mix", "build_peer_benchmarks", "yoy_comparison"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_tables(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), name, odd)
