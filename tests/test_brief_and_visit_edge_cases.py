"""Edge cases of benchmarks, briefs, visits, summaries and rules (inputs are made up for the tests)."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import builders as b
from pyspark.sql import functions as F

from dealerpulse.operators import alerts, basket, briefs, mix, turnover
from dealerpulse.sources.csv_io import parse_struct_text

START, END = date(2025, 8, 1), date(2026, 9, 1)


def test_basket_gap_with_missing_joint_pairs(spark):
    rows = []
    for k in range(90):
        cats = ["X", "Y"] if k < 40 else ["X"]
        rows += [{"dealer_code": "BIG", "order_number": f"b{k}", "aftersales_category": c} for c in cats]
    rows += [{"dealer_code": "SMALL", "order_number": f"s{k}", "aftersales_category": "X"} for k in range(10)]
    masters = b.master(spark, [{"dealer_code": "BIG"}, {"dealer_code": "SMALL"}])
    out = basket.build_basket_gaps(b.orders(spark, rows), masters, b.lines(spark, [{"dealer_code": "SMALL"}]), START, END)
    r = [x for x in out.collect() if x["dealer_code"] == "SMALL"][0]
    assert (r["antecedent_category"], r["below_benchmark_category"]) == ("X", "Y")
    assert (r["country_confidence_pct"], r["dealer_confidence_pct"], r["confidence_gap_pct"]) == (40.0, 0.0, 40.0)
    assert (r["dealer_joint_baskets"], r["dealer_antecedent_baskets"], r["country_antecedent_baskets"]) == (0, 10, 100)


def test_category_mix_shares(spark):
    rows = [{"dealer_code": "A", "aftersales_category": "Brake Systems", "net_amount": 20},
            {"dealer_code": "A", "aftersales_category": "Lighting", "net_amount": 180},
            {"dealer_code": "B", "aftersales_category": "Brake Systems", "net_amount": 280},
            {"dealer_code": "B", "aftersales_category": "Lighting", "net_amount": 720}]
    out = mix.build_category_mix(b.lines(spark, rows), b.categories(spark), START, END).collect()
    a = {r["aftersales_category"]: r for r in out if r["dealer_code"] == "A"}
    assert (a["Brake Systems"]["dealer_mix_pct"], a["Brake Systems"]["country_benchmark_mix_pct"],
            a["Brake Systems"]["gap_pct"]) == (10.0, 25.0, 15.0)
    assert a["Unknown"]["dealer_mix_pct"] == 0.0
    assert len(out) == 6


def test_struct_text_parsing(spark):
    df = spark.createDataFrame([("{a=1.5, b=null, junk, a=2}",), ("null",), ("  ",), (None,)], "t string")
    out = [r[0] for r in df.select(parse_struct_text(df["t"])).collect()]
    assert out[0] == {"a": 2.0, "b": None}
    assert out[1:] == [{}, {}, {}]


def test_mix_gap_candidates(spark):
    rows = [("A", "C1", "Brake Systems", 1.0, 0.99, -0.01), ("A", "C1", "Lighting", 5.0, 5.0, 0.0),
            ("A", "C1", "Unknown", 2.0, 4.0, 2.0)]
    df = spark.createDataFrame(rows, "dealer_code string, country string, aftersales_category string, "
                                     "dealer_mix_pct double, country_benchmark_mix_pct double, gap_pct double")
    out = briefs.top_mix_gaps(df, b.categories(spark)).collect()
    assert [(r["aftersales_category"], r["kind"], r["rank"]) for r in out] == [("Unknown", "opportunity", 1)]


def test_cross_sell_thresholds(spark):
    rows = [("A", "X", "Y", 2.0, 10), ("A", "X", "Z", 50.0, 9), ("A", "Y", "Z", 1.99, 50)]
    df = spark.createDataFrame(rows, "dealer_code string, antecedent_category string, below_benchmark_category string, "
                                     "confidence_gap_pct double, dealer_antecedent_baskets bigint").withColumns(
        {"country_confidence_pct": F.lit(1.0), "dealer_confidence_pct": F.lit(0.0)})
    out = briefs.top_cross_sell_gaps(df).collect()
    assert [(r["ordered_category"], r["missing_category"]) for r in out] == [("X", "Y")]


def test_reply_parsing(spark):
    obj = {"summary": "s", "pitch": [{"issue": "i", "data": "d", "action": "a"}],
           "top_issues": [{"num": 1, "title": "t", "root_cause": "r", "impact": "m"}]}
    text = "```json\n" + json.dumps(obj) + "\n```"
    rows = [
        {"content": [{"type": "tool_use", "text": None}, {"type": "text", "text": text[:20]},
                     {"type": "text", "text": text[20:]}]},
        {"content": [{"type": "text", "text": json.dumps(obj)}], "stop_reason": "max_tokens"},
        {"content": [{"type": "text", "text": "{not json"}], "stop_reason": None},
        {"content": [{"type": "text", "text": json.dumps({"summary": "s", "pitch": []})}]},
    ]
    out = {r["reply_id"]: r for r in briefs.parse_brief_responses(b.replies(spark, rows)).collect()}
    assert out[1]["status"] == "ok" and out[1]["pitch"][0]["action"] == "a" and out[1]["top_issues"][0]["num"] == 1
    assert out[2]["status"] == "truncated" and out[2]["summary"] is None
    assert out[3]["status"] == "malformed"
    assert out[4]["status"] == "empty_pitch" and out[4]["summary"] == "s"


def test_stale_brief_reasons(spark):
    profiles = spark.createDataFrame([("D1",), ("D2",), ("D3",), ("D4",)], "dealer_code string")
    stored = b.briefs(spark, [{"dealer_code": "D1"}, {"dealer_code": "D2", "run_date": "2026-08-01"},
                              {"dealer_code": "D4"}])
    later = datetime(2026, 9, 1, 12, tzinfo=timezone.utc)
    writes = b.changes(spark, [
        {"path_dealer_code": "D1", "received_at": later, "body": json.dumps({"status": "submitted"})},
        {"path_dealer_code": "D4", "received_at": later, "body": json.dumps({"status": "Submitted"})},
    ])
    out = {r["dealer_code"]: r["reason"] for r in briefs.stale_briefs(profiles, stored, writes, "2026-09-01").collect()}
    assert out == {"D1": "new_capture", "D2": "old_run", "D3": "no_brief"}


def test_target_and_decline_rules(spark):
    t = spark.createDataFrame([("D1", 79.0, 90.0, 95.0)], "dealer_code string, M1_AchvPct double, M2_AchvPct double, "
                                                          "M3_AchvPct double")
    for c in ("dealer_name", "country", "dealer_master_country", "region", "dealer_city", "district_area"):
        t = t.withColumn(c, F.lit(None).cast("string"))
    r = alerts.target_alerts(t).collect()[0]
    assert (r["declining"], r["all_missed"], r["critical"], r["improving"]) == (True, True, True, False)
    long = spark.createDataFrame([("D", "a", 2, 25.0), ("D", "b", 2, 25.01), ("D", "c", 3, 9.99), ("D", "d", 1, None)],
                                 "dealer_code string, category string, decline_month_count int, avg_decline_pct double")
    out = {r["category"]: r for r in alerts.decline_alerts(long).collect()}
    assert [out[c]["risk_level"] for c in "abc"] == ["moderate", "high", "low"]
    assert out["a"]["flagged_categories"] == 3 and not out["a"]["severe_category"]


def test_recency_flag_boundary(spark):
    rows = [{"dealer_code": "A", "invoice_number": n, "invoice_date": date(2026, 8, 1), "net_amount": 1000} for n in "xy"]
    rows += [{"dealer_code": "B", "invoice_number": n, "invoice_date": date(2026, 7, 31), "net_amount": 1000} for n in "xy"]
    rows += [{"dealer_code": "C", "invoice_number": "z", "invoice_date": date(2026, 8, 30), "net_amount": 10}]
    out = {r["dealer_code"]: r for r in turnover.turnover_recency_flag(b.lines(spark, rows)).collect()}
    assert out["A"]["recency_days"] == 30 and not out["A"]["flag"]
    assert out["B"]["recency_days"] == 31 and out["B"]["flag"]
