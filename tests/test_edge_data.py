"""Data at the edges: late lines, failed runs, republished and empty sections, strict JSON, white space, file schemas."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from dealerpulse.functions.exprs import json_object
from dealerpulse.operators import briefs, quality
from dealerpulse.plans.briefs import profile_store_refresh
from dealerpulse.session import new_work_dir
from dealerpulse.sources import csv_io, tables
from dealerpulse.streaming import invoices
from dealerpulse.streaming.common import run_to_end

NOW = datetime(2026, 9, 1, tzinfo=timezone.utc)


def test_a_late_file_counts_and_its_copies_do_not(spark, sf0001):
    work = new_work_dir(spark, "late")
    lines = tables.read_table(spark, sf0001, "invoice_lines").filter("invoice_date is not null").dropDuplicates(["line_id"]).orderBy("line_id").limit(60)
    late = lines.filter("line_id % 2 = 0").withColumn("loaded_at", F.col("loaded_at") - timedelta(days=400))
    for part in (lines.filter("line_id % 2 = 1"), late, late):
        part.coalesce(1).write.mode("append").parquet(f"{work}/in")
        run_to_end(invoices.start_invoice_monthly_totals(spark, f"{work}/in", f"{work}/out", f"{work}/check"))
    assert invoices.current_monthly_totals(spark, f"{work}/out").agg(F.sum("lines")).first()[0] == 60


def test_only_one_json_object_is_one(spark):
    texts = ['{"a": 1}', ' {"a": {"b": [1]}} ', "{}", '{"a": 1} words', "{'a': 1}", '{"a": 1}, {"b": 2}', "[]", "1", "", None, '{"a": ']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert {r["i"] for r in rows.filter(json_object(F.col("t")).isNotNull()).collect()} == {0, 1, 2}


def test_replies_with_a_line_break_before_the_fence(spark):
    # Made-up model replies.
    texts = ['\n```json\n{"summary": "s", "pitch": []}\n```', '{"summary": "s"} as asked']
    rows = spark.createDataFrame([(i, "d", "2026-09-01", None, [("text", t)]) for i, t in enumerate(texts)],
                                 "reply_id long, dealer_code string, run_date string, stop_reason string, content array<struct<type: string, text: string>>")
    assert {r["reply_id"]: r["status"] for r in briefs.parse_brief_responses(rows).collect()} == {0: "empty_pitch", 1: "malformed"}


def test_csv_keeps_white_space_and_struct_text_takes_plain_numbers(spark):
    df = spark.createDataFrame([("  padded name ",), ("\ttab",)], "name string")
    path = f"{new_work_dir(spark, 'csv')}/out"
    csv_io.write_result_csv(df, path)
    assert {r[0] for r in csv_io.read_result_csv(spark, path, df.schema).collect()} == {"  padded name ", "\ttab"}
    parsed = spark.range(1).select(csv_io.parse_struct_text(F.lit("{a=1.5d, b=0x1p3, c= -2.5e1 }"))).first()[0]
    assert parsed == {"a": None, "b": None, "c": -25.0}


def test_every_file_must_have_the_declared_schema(spark, sf0001):
    source = new_work_dir(spark, "drift")
    lines = tables.read_table(spark, sf0001, "invoice_lines").limit(5)
    lines.write.parquet(f"{source}/invoice_lines.parquet")
    tables.check_schema(spark, source, "invoice_lines")
    lines.drop("net_amount").write.mode("append").parquet(f"{source}/invoice_lines.parquet")
    with pytest.raises(tables.SchemaMismatch, match="net_amount"):
        tables.check_schema(spark, source, "invoice_lines")


def test_validated_lines_are_written_once_in_few_files(spark, sf0001):
    path = f"{new_work_dir(spark, 'validated')}/lines"
    lines = tables.read_table(spark, sf0001, "invoice_lines").withColumn("dealer_code", F.when(F.col("line_id") % 50 == 0, "\t").otherwise(F.col("dealer_code")))
    stored = quality.write_validated(quality.validate_lines(lines.repartition(40)), path)
    n = lines.select("line_id").distinct().count()
    assert stored.count() == n == stored.select("line_id").distinct().count()
    assert stored.filter("dealer_code = '\t' and status = 'clean'").count() == 0
    assert len(stored.inputFiles()) <= 2 * stored.select("status", "invoice_month").distinct().count()


def test_every_profiled_dealer_has_a_valid_or_a_stale_brief(spark, sf0001):
    store, changes = tables.read_table(spark, sf0001, "brief_store"), tables.read_table(spark, sf0001, "visit_changes")
    profiles = store.select("dealer_code").union(spark.createDataFrame([("new",)], "dealer_code string")).withColumn("run_date", F.lit("2026-09-01"))
    valid = briefs.brief_lookup(profiles, store, changes, "2026-09-01")
    stale = briefs.stale_briefs(profiles, store, changes, "2026-09-01")
    codes = [r[0] for r in valid.select("dealer_code").union(stale.select("dealer_code")).collect()]
    assert sorted(codes) == sorted(r[0] for r in profiles.select("dealer_code").collect()) and valid.count()
    assert briefs.brief_lookup(profiles, store, changes, "2026-09-01", ["new", "new"]).count() == 0
