"""Hand-computed edge cases of the KPI operators (inputs are made up for the tests)."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import builders as b
from pyspark.sql import functions as F

from dealerpulse.operators import decline, segmentation, targets, turnover, yoy

AS_OF = date(2026, 9, 1)
SCOPE = ["R1"]


def by(rows, key):
    return {r[key]: r for r in rows}


def test_abc_thirds_and_maximum_ytd(spark):
    months = [{"dealer_code": f"D{i}", "sales_actual_YTD": v} for i, v in enumerate([700, 600, 500, 400, 300, 200, 100])]
    months += [{"dealer_code": "OUT", "sales_actual_YTD": 9999}, {"dealer_code": "D2", "month": 7, "sales_actual_YTD": 450}]
    masters = [{"dealer_code": f"D{i}"} for i in range(7)] + [{"dealer_code": "OUT", "region": "R2"}]
    out = segmentation.abc_segmentation(b.monthly(spark, months), b.master(spark, masters), AS_OF, SCOPE).collect()
    segs = [r["segment"] for r in sorted(out, key=lambda r: -r["ytd_sales_eur"])]
    assert segs == ["A", "A", "A", "B", "B", "C", "C"]
    assert by(out, "dealer_code")["D2"]["ytd_sales_eur"] == Decimal("500")


def test_weekly_thresholds(spark):
    rows = [{"dealer_code": d, "net_amount": v} for d, v in
            [("A", 260000.01), ("B", 260000), ("C", 60000), ("N", None)]]
    out = by(segmentation.weekly_growth_abc(b.lines(spark, rows)).collect(), "dealer_code")
    assert [out[k]["dealer_ABC_seg"] for k in "ABCN"] == ["A", "B", "C", "C"]
    assert out["N"]["total_sales"] is None


def _series(dealer, category, values):
    dates = [date(2026, 5, 3), date(2026, 6, 3), date(2026, 7, 3), date(2026, 8, 3)]
    return [{"dealer_code": dealer, "aftersales_category": category, "invoice_date": d, "net_amount": v}
            for d, v in zip(dates, values) if v is not None]


def test_sustained_decline_rule(spark):
    rows = _series("D1", "Brake Systems", [100, 80, 90, 45]) + _series("D2", "Brake Systems", [100, 50, None, None])
    rows += _series("D3", "Brake Systems", [0, 100, 0, 0]) + _series("D2", "Lighting", [None, 1, None, None])
    rows += _series("D3", "Lighting", [None, None, 1, None])
    lines = b.lines(spark, rows)
    long = {(r["dealer_code"], r["category"]): r for r in
            decline.mom_decline_long(lines, b.categories(spark), AS_OF, SCOPE).collect()}
    assert long[("D1", "Brake Systems")]["avg_decline_pct"] == 35.0
    assert long[("D2", "Brake Systems")]["avg_decline_pct"] == 75.0
    assert long[("D3", "Brake Systems")]["decline_month_count"] == 1
    assert long[("D3", "Brake Systems")]["avg_decline_pct"] is None
    assert len(long) == 9
    wide = by(decline.mom_decline(lines, b.categories(spark), AS_OF, SCOPE).collect(), "dealer_code")
    assert wide["D1"]["Brake_Systems"] == "80.00, 90.00, 45.00"
    assert wide["D1"]["Categories_With_Decline_Pct"] == "Brake Systems: 35.00%"
    assert wide["D3"]["Categories_With_Decline_Pct"] == "None"


def test_unknown_category_counts_differ_between_decline_and_yoy(spark):
    labels = [None, " ", "Unknown", "Spare Wheels"]
    rows = [{"aftersales_category": lab, "net_amount": 10, "invoice_date": date(2026, 8, 5)} for lab in labels]
    lines = b.lines(spark, rows)
    long = {r["category"]: r for r in decline.mom_decline_long(lines, b.categories(spark), AS_OF, SCOPE).collect()}
    assert long["Unknown"]["m1"] == Decimal("30.00")
    wide = yoy.yoy_comparison(lines, b.categories(spark), AS_OF, SCOPE).collect()[0]
    assert wide["Unknown"] == Decimal("20.00")


def test_yoy_percentages(spark):
    rows = []
    for dealer, cy, ly in [("P", 150, 100), ("Z", 5, 0), ("N", -50, -100)]:
        rows.append({"dealer_code": dealer, "net_amount": cy, "invoice_date": date(2026, 8, 2)})
        rows.append({"dealer_code": dealer, "net_amount": ly, "invoice_date": date(2025, 8, 2)})
    out = by(yoy.yoy_comparison(b.lines(spark, rows), b.categories(spark), AS_OF, SCOPE).collect(), "dealer_code")
    assert out["P"]["Brake_Systems_YOY_PCT"] == 50.0
    assert out["Z"]["Brake_Systems_YOY_PCT"] is None
    assert out["N"]["Brake_Systems_YOY_PCT"] == -50.0


def test_revenue_rounding_and_tiers(spark):
    months = [{"dealer_code": "A", "sales_actual_MTD": 100.40}, {"dealer_code": "A", "year": 2025, "sales_actual_MTD": 100.20}]
    for code, cy in [("N", 5), ("M", 90), ("S", 110)]:
        months += [{"dealer_code": code, "sales_actual_MTD": cy}, {"dealer_code": code, "year": 2025, "sales_actual_MTD": 100}]
    months[2]["sales_actual_MTD"], months[3]["sales_actual_MTD"] = 5, 0
    masters = [{"dealer_code": "A", "country": "X"}, {"dealer_code": "N", "region": "R9"}, {"dealer_code": "M"},
               {"dealer_code": "S"}]
    out = by(yoy.revenue_yoy(b.monthly(spark, months), b.master(spark, masters), AS_OF, SCOPE).collect(), "dealer_code")
    a = out["A"]
    assert (a["current_year_sales_eur"], a["last_year_sales_eur"], a["sales_gap_eur"]) == (100, 100, 0)
    assert a["sales_growth_decline_pct"] == 0.2 and a["sales_performance_tag"] == "Growth"
    assert "N" not in out
    assert out["M"]["dealer_health_tag"] == "Needs Monitoring" and out["S"]["dealer_health_tag"] == "Stable"


def test_customer_trend_labels(spark):
    rows = []
    for dealer, counts in [("D1", [10, 8, 8, 4]), ("D2", [0, 0, 103, 0])]:
        for month, n in zip([5, 6, 7, 8], counts):
            rows += [{"dealer_code": dealer, "customer_code": f"C{k}", "invoice_date": date(2026, month, 2)} for k in range(n)]
        rows.append({"dealer_code": dealer, "customer_code": None, "invoice_date": date(2026, 8, 3)})
    out = by(decline.customer_trend(b.lines(spark, rows), AS_OF, SCOPE).collect(), "dealer_code")
    assert (out["D1"]["customer_count_last_3_months"], out["D1"]["customer_count_trend"]) == ("8, 8, 4", "Declining: 35.00%")
    assert (out["D2"]["customer_count_last_3_months"], out["D2"]["customer_count_trend"]) == ("0, 103, 0", "Stable")


def test_customer_growth_null_ranks_lowest(spark):
    rows = []
    for dealer, cy, ly in [("A", 3, 4), ("B", 3, 0), ("C", 5, 4)]:
        rows += [{"dealer_code": dealer, "customer_code": f"c{k}", "invoice_date": date(2026, 8, 2)} for k in range(cy)]
        rows += [{"dealer_code": dealer, "customer_code": f"c{k}", "invoice_date": date(2025, 8, 2)} for k in range(ly)]
    out = by(yoy.comp_customer_count(b.lines(spark, rows), AS_OF, SCOPE).collect(), "dealer_code")
    assert out["A"]["growth_degrowth_pct"] == -25.0 and out["B"]["growth_degrowth_pct"] is None
    assert out["B"]["customer_growth_health_tag"] == "Critical"
    assert out["A"]["customer_growth_health_tag"] == "Needs Monitoring"


def test_turnover_score_and_tags(spark):
    rows = []
    for month in range(3, 8):
        rows += [{"dealer_code": "T", "invoice_date": date(2026, month, 5), "invoice_number": f"{month}-{k}",
                  "net_amount": 10, "dealer_landing_price": 10} for k in range(10)]
    rows += [{"dealer_code": "T", "invoice_date": date(2026, 8, 5), "invoice_number": f"8-{k}", "net_amount": 12,
              "dealer_landing_price": 7} for k in range(10)]
    rows += [{"dealer_code": "S", "invoice_date": date(2026, m, 5), "net_amount": 100} for m in (5, 6, 7, 8)]
    out = by(turnover.high_turnover_low_activity(b.lines(spark, rows), SCOPE, date(2026, 8, 1)).collect(), "dealer_code")
    t = out["T"]
    assert t["turnover_score"] == 16.0
    assert t["dealer_segment"] == "High Turnover, Low Activity"
    assert t["ai_opportunity_tag"] == "Replenishment Opportunity"
    assert t["purchase_risk_level"] == "High"
    assert t["historical_invoice_counts"] == "10.0, 10.0, 10.0, 10.0, 10.0"
    s = out["S"]
    assert s["historical_months_available"] == 3 and s["turnover_tag"] == "Data <= 3 Months Available"
    assert s["purchase_risk_level"] == "Cannot Comment"


def test_baseline_averages_only_months_with_lines(spark):
    rows = [{"dealer_code": "T", "invoice_date": date(2026, m, 5), "net_amount": 100} for m in (3, 4, 5, 6, 8)]
    out = turnover.high_turnover_low_activity(b.lines(spark, rows), SCOPE, date(2026, 8, 1)).collect()[0]
    assert out["dealer_avg_monthly_sales_revenue"] == 100.0
    assert out["historical_sales_values"] == "100.0, 100.0, 100.0, 100.0, 0.0"


def test_purchase_risk_thresholds(spark):
    df = spark.createDataFrame([(-15.0,), (-25.0,), (-40.0,)], "p double")
    tags = turnover.turnover_tags(F.lit(1.0), F.col("p"), F.lit(0.0), F.lit(5))
    assert [r[0] for r in df.select(tags[5]).collect()] == ["Normal", "High", "Critical"]


def test_sales_versus_target(spark):
    months = [{"dealer_code": "A", "sales_actual_MTD": 90, "sales_target_MTD": 120},
              {"dealer_code": "Z", "sales_actual_MTD": 90, "sales_target_MTD": 0}]
    masters = [{"dealer_code": c} for c in ("A", "Z", "NOLINES")]
    lines = b.lines(spark, [{"dealer_code": "A"}, {"dealer_code": "Z"}])
    sale = by(targets.sale_revenue_vs_target(b.monthly(spark, months), b.master(spark, masters), lines, AS_OF, SCOPE)
              .collect(), "dealer_code")
    assert (sale["A"]["M1_Gap_EUR"], sale["A"]["M1_AchvPct"]) == (Decimal("-30.00"), 75.0)
    assert (sale["Z"]["M1_Gap_EUR"], sale["Z"]["M1_AchvPct"]) == (Decimal("90.00"), None)
    assert sale["NOLINES"]["country"] is None and sale["NOLINES"]["M1_Actual"] is None
    purchase = targets.purchase_revenue_vs_target(b.monthly(spark, months), b.master(spark, masters), lines, AS_OF, SCOPE)
    assert "NOLINES" not in {r["dealer_code"] for r in purchase.collect()}
