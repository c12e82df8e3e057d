"""Streaming jobs: stop and restart from the checkpoint gives the batch result, with no loss or double count."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from dealerpulse.operators import rollups
from dealerpulse.operators.briefs import submitted_captures
from dealerpulse.sources.tables import read_table
from dealerpulse.streaming import common
from dealerpulse.streaming import briefs as brief_stream
from dealerpulse.streaming import invoices
from dealerpulse.streaming.common import run_to_end
from oracle import rows_of


def _split(df, folder, parts, order):
    """Write ``df`` in ``parts`` consecutive slices (by ``order``) as separate Parquet files."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(f"{folder}/part{p:03d}")


def _stage(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        for f in os.listdir(f"{src}/{n}"):
            if f.endswith(".parquet"):
                os.link(f"{src}/{n}/{f}", f"{dst}/{n}-{f}")


def test_invoice_stream_counts_each_line_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="invoice-stream-")
    lines = read_table(spark, sf001, "invoice_lines")
    _split(lines, f"{work}/slices", 5, "loaded_at")
    names = sorted(os.listdir(f"{work}/slices"))
    inbox, ck, out = f"{work}/inbox", f"{work}/ck", f"{work}/out"
    _stage(f"{work}/slices", inbox, names[:3])
    run_to_end(invoices.start_invoice_monthly_totals(spark, inbox, out, ck, max_files_per_trigger=1))
    invoices.compact_monthly_totals(spark, out)
    _stage(f"{work}/slices", inbox, names[3:])
    run_to_end(invoices.start_invoice_monthly_totals(spark, inbox, out, ck, max_files_per_trigger=1))
    got = rows_of(invoices.current_monthly_totals(spark, out))
    batch = rollups.dealer_month_category_rollup(lines).groupBy("dealer_code", "invoice_month").agg(
        F.sum("sales").cast("decimal(18,2)").alias("sales"), F.sum("lines").alias("lines"))
    want = rows_of(batch)
    assert sorted(got[1], key=str) == sorted(want[1], key=str)


def test_brief_invalidation_stream_matches_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="brief-stream-")
    changes = read_table(spark, sf001, "visit_changes")
    store = read_table(spark, sf001, "brief_store")
    _split(changes, f"{work}/slices", 4, "seq")
    names = sorted(os.listdir(f"{work}/slices"))
    inbox, ck, out = f"{work}/inbox", f"{work}/ck", f"{work}/out"
    _stage(f"{work}/slices", inbox, names[:1])
    run_to_end(brief_stream.start_brief_invalidation(spark, inbox, store, out, ck, max_files_per_trigger=1))
    brief_stream.compact_invalidations(spark, out)
    _stage(f"{work}/slices", inbox, names[1:])
    run_to_end(brief_stream.start_brief_invalidation(spark, inbox, store, out, ck, max_files_per_trigger=1))
    got = rows_of(brief_stream.current_invalidations(spark, out))
    batch = (submitted_captures(changes).join(store.select("dealer_code", "generated_at"), "dealer_code")
             .filter("generated_at < received_at").groupBy("dealer_code")
             .agg(F.max("received_at").alias("last_submitted_at"), F.count(F.lit(1)).alias("captures")))
    assert sorted(got[1], key=str) == sorted(rows_of(batch)[1], key=str)


def test_compaction_leaves_out_the_batch_that_may_still_be_written(spark):
    root = tempfile.mkdtemp(prefix="compaction-")
    write = lambda batch, rows: spark.createDataFrame(rows, "k string, v int").write.mode("overwrite").parquet(f"{root}/batches/batch={batch}")
    now = lambda: {r["k"]: r["v"] for r in common.fold_latest(spark, root, ["k"], ["v"], "batch").collect()}
    write(0, [("a", 1), ("b", 1)])
    assert common.compact(spark, root, ["k"], ["v"], "batch") is None
    write(1, [("a", 2)])  # half of the batch is there
    assert common.compact(spark, root, ["k"], ["v"], "batch") is not None
    write(1, [("a", 2), ("b", 2), ("c", 2)])
    assert now() == {"a": 2, "b": 2, "c": 2}
    assert common.compact(spark, root, ["k"], ["v"], "batch") is None  # nothing new is finished
    write(2, [("c", 3)])
    assert common.compact(spark, root, ["k"], ["v"], "batch") is not None and now() == {"a": 2, "b": 2, "c": 3}
