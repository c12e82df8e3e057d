"""Queries without reference SQL, checked against plain-Python versions over the same inputs."""

from __future__ import annotations

import json
from collections import defaultdict

from dealerpulse import config, jobs
from dealerpulse.operators import alerts, briefs, profiles
from dealerpulse.plans.kpi_run import KpiRun
from dealerpulse.sources.tables import load_sales_tables, read_table


def _run(spark, source):
    return KpiRun(load_sales_tables(spark, source))


def test_stale_briefs(spark, sf001):
    run = _run(spark, sf001)
    prof = profiles.dealer_profiles(run.sections(), config.RUN_DATE, run.mom_long())
    store = read_table(spark, sf001, "brief_store")
    changes = read_table(spark, sf001, "visit_changes")
    got = {r["dealer_code"]: r["reason"] for r in briefs.stale_briefs(prof, store, changes, config.RUN_DATE).collect()}
    stored = {r["dealer_code"]: r for r in store.collect()}
    latest_capture = defaultdict(list)
    for c in changes.collect():
        if c["target"] != "capture" or c["body"] is None:
            continue
        try:
            doc = json.loads(c["body"])
        except ValueError:
            continue
        if isinstance(doc, dict) and doc.get("status") == "submitted":
            latest_capture[doc.get("dealer_code") or c["path_dealer_code"]].append(c["received_at"])
    want = {}
    for r in prof.select("dealer_code").collect():
        d = r["dealer_code"]
        b = stored.get(d)
        if b is None:
            want[d] = "no_brief"
        elif b["run_date"] != config.RUN_DATE:
            want[d] = "old_run"
        elif any(t > b["generated_at"] for t in latest_capture.get(d, [])):
            want[d] = "new_capture"
    assert got == want


def test_alert_board(spark, sf001):
    run = _run(spark, sf001)
    prof = profiles.dealer_profiles(run.sections(), config.RUN_DATE, run.mom_long())
    seg = alerts.segment_alerts(run.section("abc_segmentation")).collect()
    tgt = alerts.target_alerts(run.section("sale_revenue_vs_target")).collect()
    dec = alerts.decline_alerts(run.mom_long()).collect()
    tov = run.section("high_turnover_low_activity").collect()
    board = {r["dealer_code"]: r for r in alerts.dealer_alert_board(
        prof, alerts.segment_alerts(run.section("abc_segmentation")),
        alerts.target_alerts(run.section("sale_revenue_vs_target")), alerts.decline_alerts(run.mom_long()),
        run.section("high_turnover_low_activity")).collect()}
    order = ["Critical", "High", "Medium", "Normal", "Cannot Comment"]
    for r in prof.collect():
        d = r["dealer_code"]
        s = [x["priority"] for x in seg if x["dealer_code"] == d]
        t = [x for x in tgt if x["dealer_code"] == d]
        c = [x for x in dec if x["dealer_code"] == d]
        k = sorted((order.index(x["purchase_risk_level"]) for x in tov if x["dealer_code"] == d))
        want = {
            "segment_priority": s[0] if s else None,
            "target_critical": any(x["critical"] for x in t),
            "all_missed": any(x["all_missed"] for x in t),
            "flagged_categories": len(c),
            "severe_category": any(x["severe_category"] for x in c),
            "purchase_risk_level": order[k[0]] if k else None,
        }
        flags = [want["segment_priority"] == "High", want["target_critical"], want["all_missed"],
                 want["flagged_categories"] > 3, want["severe_category"],
                 want["purchase_risk_level"] in ("Critical", "High")]
        want["alert_count"] = sum(flags)
        assert {key: board[d][key] for key in want} == want, d


def test_report_ranked_sections(spark, sf001):
    report = {(r["section"], r["rank"]): r for r in jobs.report_lines(spark, sf001).collect()}
    rated = [r for r in jobs.sale_revenue_vs_target(spark, sf001).collect() if r["M1_AchvPct"] is not None]

    def subject(r):
        return r["dealer_name"] if r["dealer_name"] is not None else r["dealer_code"]

    best = sorted(rated, key=lambda r: (-r["M1_AchvPct"], r["dealer_code"], subject(r)))[:5]
    worst = sorted(rated, key=lambda r: (r["M1_AchvPct"], r["dealer_code"], subject(r)))[:5]
    for section, rows in (("best_achievers", best), ("worst_achievers", worst)):
        for i, r in enumerate(rows, 1):
            got = report[(section, i)]
            assert (got["subject"], got["value"]) == (subject(r), r["M1_AchvPct"])
            assert got["text"].startswith(f"{i}. ")
    mom = jobs.summarize_mom(spark, sf001).collect()
    for r in mom:
        if r["rank"] is not None:
            assert report[("top_decliners", r["rank"])]["subject"] == r["dealer_code"]
    assert report[("totals", 1)]["value"] == jobs.abc_segmentation(spark, sf001).count()
