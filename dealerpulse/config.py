"""Default parameters of the KPI jobs.

The defaults describe one reporting run; every operator takes them as
arguments, so nothing here is read implicitly by the operators themselves.
"""

from __future__ import annotations

from datetime import date

# Reporting date: M1 is the last complete month before the month of AS_OF.
AS_OF = date(2026, 9, 1)
# Regions a KPI run reports on; None means every region.
SCOPE = ("Norvania North",)
# Run label stored with dealer profiles and briefs.
RUN_DATE = "2026-09-01"
# Twelve-month window of the benchmark builders: [start, end).
BENCHMARK_START = date(2025, 8, 1)
BENCHMARK_END = date(2026, 9, 1)

# Legacy weekly view: ISO week numbers and the fixed A/B thresholds (EUR).
WEEKS = (19, 20, 21, 22)
WEEKLY_A_MIN = 260000
WEEKLY_B_MIN = 60000

# The eleven KPI sections of one scheduled run, in publishing order.
SECTIONS = (
    "abc_segmentation",
    "mom_decline",
    "yoy_comparison",
    "revenue_yoy",
    "customer_trend",
    "comp_customer_count",
    "high_turnover_low_activity",
    "sale_revenue_vs_target",
    "purchase_revenue_vs_target",
    "market_basket_opportunities",
    "category_mix_benchmark",
)
