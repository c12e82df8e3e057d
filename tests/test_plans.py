"""The scheduled run: partial failure, all-failed error, re-run replacement, published snapshot and stores."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timezone

import builders as b
import pytest

from dealerpulse.config import SECTIONS
from dealerpulse.plans import kpi_run
from dealerpulse.plans.briefs import merge_replies
from dealerpulse.sources.tables import SalesTables, load_sales_tables
from oracle import rows_of

AT = datetime(2026, 9, 1, 7, tzinfo=timezone.utc)


def test_all_failed_raises(spark):
    with pytest.raises(RuntimeError, match="every KPI section failed"):
        kpi_run.combine_results(spark, {}, list(SECTIONS), AT)


def test_combine_results_flags(spark, sf0001):
    run = kpi_run.KpiRun(load_sales_tables(spark, sf0001))
    rows = {r["section"]: r for r in kpi_run.combine_results(spark, run.sections(), ["revenue_yoy"], AT).collect()}
    assert rows["revenue_yoy"]["status"] == "failed" and rows["revenue_yoy"]["rows"] is None
    assert all(r["partial"] and r["failed_queries"] == ["revenue_yoy"] for r in rows.values())
    assert all(r["status"] in ("ok", "empty") for k, r in rows.items() if k != "revenue_yoy")


def test_reply_store_upsert(spark):
    store = b.briefs(spark, [{"dealer_code": "OLD", "run_date": "2026-08-01"},
                             {"dealer_code": "NEWER", "run_date": "2026-10-01"}])
    good = {"summary": "fresh", "pitch": [{"issue": "i", "data": "d", "action": "a"}], "top_issues": []}
    replies = b.replies(spark, [
        {"dealer_code": "OLD", "content": [{"type": "text", "text": json.dumps(good)}]},
        {"dealer_code": "NEWER", "content": [{"type": "text", "text": json.dumps(good)}]},
        {"dealer_code": "NEW", "content": [{"type": "text", "text": json.dumps(good)}]},
        {"dealer_code": "BAD", "content": [{"type": "text", "text": "not json"}]},
    ])
    merged, rejected = merge_replies(store, replies, AT)
    out = {r["dealer_code"]: r for r in merged.collect()}
    assert set(out) == {"OLD", "NEWER", "NEW"}
    assert out["OLD"]["summary"] == "fresh" and out["OLD"]["generated_at"].replace(tzinfo=None) == datetime(2026, 9, 1, 7)
    assert out["NEWER"]["summary"] == "s"
    assert [r["dealer_code"] for r in rejected.collect()] == ["BAD"]
    again, _ = merge_replies(merged, replies, AT)
    assert sorted(rows_of(again)[1], key=str) == sorted(rows_of(merged)[1], key=str)


def test_shared_frames_are_read_by_few_tasks(spark):
    tables = SalesTables(b.lines(spark, [{"dealer_code": f"D{i % 7}"} for i in range(30)]), b.monthly(spark, [{}]), b.master(spark, [{}]), b.categories(spark))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        run = kpi_run.KpiRun(tables, share=True)
        assert run.attr_sets().rdd.getNumPartitions() < 10 and run.latest_attrs().rdd.getNumPartitions() < 10
        assert run.attr_sets().count() == 7
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
