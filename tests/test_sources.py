"""Readers and writers: schema checks, CSV round trips, snapshots, benchmark files."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealerpulse import jobs
from dealerpulse.sources import benchmark_files, csv_io, tables
from dealerpulse.sources.tables import SchemaMismatch
from oracle import rows_of


def test_scan_keeps_every_row_and_type(spark, sf0001):
    lines, monthly, dealers = tables.scan_sales_tables(spark, sf0001)
    raw = spark.read.parquet(os.path.join(sf0001, "invoice_lines.parquet"))
    assert lines.count() == raw.count()
    assert dict(lines.dtypes)["net_amount"] == "decimal(18,2)" and dict(lines.dtypes)["loaded_at"] == "timestamp"
    assert "sales_actual_YTD" in monthly.columns and dealers.count() > 0


def test_schema_mismatch_names_table_and_column(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="schema-")
    for name in ("dealer_month", "dealer_master"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    bad = spark.read.parquet(os.path.join(sf0001, "invoice_lines.parquet")).withColumn("quantity", F.col("quantity").cast("string"))
    bad.write.parquet(os.path.join(folder, "invoice_lines.parquet"))
    with pytest.raises(SchemaMismatch, match="invoice_lines: column quantity"):
        tables.scan_sales_tables(spark, folder)


def test_result_csv_round_trip(spark, sf001):
    abc = jobs.abc_segmentation(spark, sf001)
    odd_names = spark.createDataFrame(
        # made-up dealer names with a comma, quotes, a line break and non-Latin text
        [("X1", 'Name, with "quotes"\nand a break', "R", "C", "City", Decimal(12), 1, "A"),
         ("X2", "Ünïcødé 名前", None, None, None, None, 2, "B")],
        abc.schema,
    )
    df = abc.unionByName(odd_names)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "abc")
    csv_io.write_result_csv(df, path)
    text = csv_io.read_csv_text(spark, path, df.columns)
    assert text.filter("dealer_code = 'X1'").collect()[0]["ytd_sales_eur"] == "12"
    back = csv_io.read_result_csv(spark, path, df.schema)
    assert sorted(rows_of(back)[1], key=str) == sorted(rows_of(df)[1], key=str)


def test_bad_numbers_become_null(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-bad-"), "t")
    spark.createDataFrame([("a", "1.5"), ("b", ""), ("c", "NULL"), ("d", "n/a"), ("e", "1,2"), ("f", " 2 ")],
                          "k string, v string").coalesce(1).write.option("header", True).csv(path)
    out = dict(csv_io.read_result_csv(spark, path, StructType.fromDDL("k string, v double")).collect())
    assert out == {"a": 1.5, "b": None, "c": None, "d": None, "e": None, "f": 2.0}


def test_benchmark_scan_skips_junk_files(spark):
    prefix = tempfile.mkdtemp(prefix="bench-")
    rows = [("C1", "R1", None, "Brake Systems", 1.0, 1.0, 1.0), ("C1", "R2", "A", "Lighting", 2.0, 2.0, 2.0)]
    df = spark.createDataFrame(rows, benchmark_files.PEER_BENCHMARK_FILE)
    df.write.parquet(f"{prefix}/C1/R1")
    df.write.parquet(f"{prefix}/C1/R2/deeper")
    open(f"{prefix}/notes.txt", "w").write("text")
    open(f"{prefix}/empty.parquet", "wb").close()
    open(f"{prefix}/C1/broken.parquet", "wb").write(b"PAR1 not parquet")
    out = benchmark_files.scan_benchmark_parquet(spark, prefix)
    assert sorted(rows_of(out)[1], key=str) == sorted(rows * 2, key=str)
