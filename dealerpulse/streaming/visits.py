"""Visit-form changelog applied continuously to the visit and capture tables.

Each micro-batch is folded to its last write per key (``upsert_visits``) and
written under ``records/batches/batch=<id>/target=<visit|capture>``; invalid
bodies go to ``quarantine`` and submitted captures to ``brief_invalidations``.
The current tables are the greatest-``seq`` record per key over the latest
compaction and the batches after it, so late writes never override newer
ones and replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealerpulse.operators import briefs, visits
from dealerpulse.sources.schemas import VISIT_CHANGES
from dealerpulse.streaming.common import compact, fold_latest, parquet_stream

KEY = ("target", "dealer_code", "visit_id")


def start_visit_changes_stream(spark: SparkSession, source_folder: str, table_root: str, checkpoint: str,
                               glob: str | None = None, max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Start the changelog stream; returns the running query."""
    root = table_root.rstrip("/")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        visits.upsert_visits(batch).write.mode("overwrite").partitionBy("target").parquet(
            f"{root}/records/batches/batch={batch_id}"
        )
        visits.rejected_writes(batch).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        briefs.submitted_captures(batch).write.mode("overwrite").parquet(f"{root}/brief_invalidations/batch={batch_id}")
        batch.unpersist()

    stream = parquet_stream(spark, source_folder, VISIT_CHANGES, glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


RECORD_VALUES = [c for c in visits.RECORD_COLUMNS if c not in KEY]


def current_visit_records(spark: SparkSession, table_root: str) -> DataFrame:
    """The visit and capture tables now: per key the record with the greatest seq.

    Reads the latest compacted snapshot (if any) plus the micro-batches
    written after it, so a read does not grow with the stream's age.
    """
    folded = fold_latest(spark, f"{table_root.rstrip('/')}/records", list(KEY), RECORD_VALUES, "seq")
    if folded is None:
        return spark.createDataFrame([], "target string, dealer_code string, visit_id string, status string, "
                                         "form_type string, visit_date string, updated_at string, submitted_by string, "
                                         "recommendation_id string, form_data string, seq bigint")
    return folded.select(*visits.RECORD_COLUMNS)


def compact_visit_records(spark: SparkSession, table_root: str) -> str | None:
    """Fold the finished micro-batches of the visit tables into a new compacted snapshot."""
    return compact(spark, f"{table_root.rstrip('/')}/records", list(KEY), RECORD_VALUES, "seq")
