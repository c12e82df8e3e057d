"""Stored briefs marked stale as submitted visit captures arrive on the changelog stream.

A stream-static join against the brief store keeps only captures received
after the stored brief was generated; an update-mode aggregation keeps, per
dealer, the latest such capture time and their number in checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealerpulse.operators.briefs import submitted_captures
from dealerpulse.sources.schemas import VISIT_CHANGES
from dealerpulse.streaming.common import compact, fold_latest, parquet_stream


def start_brief_invalidation(spark: SparkSession, source_folder: str, brief_store: DataFrame, out_root: str,
                             checkpoint: str, glob: str | None = None, max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    changes = parquet_stream(spark, source_folder, VISIT_CHANGES, glob, max_files_per_trigger)
    stored = brief_store.select("dealer_code", "generated_at")
    stale = (
        submitted_captures(changes).join(stored, "dealer_code")
        .filter(F.col("generated_at") < F.col("received_at"))
        .groupBy("dealer_code")
        .agg(F.max("received_at").alias("last_submitted_at"), F.count(F.lit(1)).alias("captures"))
    )
    root = out_root.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batches/batch={batch_id}")

    writer = stale.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_invalidations(spark: SparkSession, out_root: str) -> DataFrame:
    """Per dealer the latest counted capture time and the number of counted captures."""
    folded = fold_latest(spark, out_root, ["dealer_code"], ["last_submitted_at", "captures"], "batch")
    if folded is None:
        return spark.createDataFrame([], "dealer_code string, last_submitted_at timestamp, captures bigint")
    return folded.select("dealer_code", "last_submitted_at", F.col("captures").cast("bigint").alias("captures"))


def compact_invalidations(spark: SparkSession, out_root: str) -> str | None:
    return compact(spark, out_root, ["dealer_code"], ["last_submitted_at", "captures"], "batch")
