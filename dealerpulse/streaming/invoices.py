"""Dealer-month sales maintained from invoice lines arriving as a stream.

Each micro-batch stores its lines by invoice month and computes the months it
touches again from all lines stored for them, each ``line_id`` once.  Re-sent
copies are exact, so they fall into the same month, and a line counts however
late it or its copy arrives.  The query itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealerpulse.functions.exprs import amount, money
from dealerpulse.sources.schemas import INVOICE_LINES
from dealerpulse.streaming.common import compact, fold_latest, parquet_stream


def start_invoice_monthly_totals(spark: SparkSession, source_folder: str, out_root: str, checkpoint: str,
                                 glob: str | None = None, max_files_per_trigger: int | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Start the stream; each micro-batch writes the months it changed under ``out_root/batches/batch=<id>``."""
    lines = parquet_stream(spark, source_folder, INVOICE_LINES, glob, max_files_per_trigger)
    root = out_root.rstrip("/")
    stored_schema = "line_id bigint, dealer_code string, net_amount decimal(18,2), sales_actual decimal(18,2), batch bigint, invoice_month date"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        month = F.trunc("invoice_date", "month").alias("invoice_month")
        new = batch.filter(F.col("invoice_date").isNotNull()).select("line_id", "dealer_code", "net_amount", "sales_actual", month)
        new.write.mode("overwrite").partitionBy("invoice_month").parquet(f"{root}/lines/batch={batch_id}")
        stored = own.read.schema(stored_schema).option("basePath", f"{root}/lines").parquet(f"{root}/lines")
        touched = [row[0] for row in stored.filter(F.col("batch") == batch_id).select("invoice_month").distinct().collect()]
        lines_once = stored.filter(F.col("invoice_month").isin(touched) & (F.col("batch") <= batch_id)).dropDuplicates(["line_id"])
        totals = lines_once.groupBy("dealer_code", "invoice_month").agg(F.sum(amount()).alias("sales"), F.count(F.lit(1)).alias("lines"))
        totals.write.mode("overwrite").parquet(f"{root}/batches/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_monthly_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Per (dealer, month) the totals from the newest batch that updated it."""
    folded = fold_latest(spark, out_root, ["dealer_code", "invoice_month"], ["sales", "lines"], "batch")
    if folded is None:
        return spark.createDataFrame([], "dealer_code string, invoice_month date, sales decimal(18,2), lines bigint")
    return folded.select("dealer_code", "invoice_month", money(F.col("sales")).alias("sales"),
                         F.col("lines").cast("bigint").alias("lines"))


def compact_monthly_totals(spark: SparkSession, out_root: str) -> str | None:
    """Fold finished batches into a compacted snapshot of the totals."""
    return compact(spark, out_root, ["dealer_code", "invoice_month"], ["sales", "lines"], "batch")
