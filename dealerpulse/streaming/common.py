"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def parquet_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of ``folder`` (optionally only those matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def read_batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """All micro-batch outputs under ``folder`` (``batch=<id>`` sub-folders), or None if none yet."""
    try:
        return spark.read.option("basePath", folder).parquet(f"{folder}/batch=*")
    except AnalysisException:
        return None


def fold_latest(spark: SparkSession, root: str, keys: list[str], columns: list[str], order: str,
                upto: int | None = None) -> DataFrame | None:
    """Per key the row with the greatest ``order`` over the compacted snapshot and the later batches.

    ``root`` holds ``batches/batch=<id>`` folders written by a stream and,
    optionally, ``compacted`` snapshots labelled with the last batch id they
    cover.  Batches after ``upto`` are left out.  None when nothing was written yet.
    """
    from pyspark.sql import functions as F

    from dealerpulse.sources import versioned

    base = root.rstrip("/")
    compacted = versioned.read_current(spark, f"{base}/compacted")
    label = versioned.current_label(spark, f"{base}/compacted") if compacted is not None else None
    covered = int(label) if label is not None else -1
    batches = read_batches(spark, f"{base}/batches")
    wanted = list(dict.fromkeys([*keys, *columns, order, "batch"]))
    parts = []
    if compacted is not None:
        parts.append(compacted.select(*wanted))
    if batches is not None:
        later = F.col("batch") > covered
        parts.append(batches.filter(later if upto is None else later & (F.col("batch") <= upto)).select(*wanted))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    payload = [c for c in wanted if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col(order)).alias("r"))
    return latest.select(*keys, *[F.col("r")[c].alias(c) for c in payload])


def compact(spark: SparkSession, root: str, keys: list[str], columns: list[str], order: str) -> str | None:
    """Fold all finished batches into a new compacted snapshot labelled with the last of their ids.

    A stream writes one batch at a time, so all but the last one found are finished; the last may still be written
    and waits for the next compaction.  None when there is nothing to fold.
    Batch folders stay in place and readers skip the covered ones, so a
    compaction that runs beside the stream never drops a write.
    """
    from pyspark.sql import functions as F

    from dealerpulse.sources import versioned

    base = root.rstrip("/")
    batches = read_batches(spark, f"{base}/batches")
    if batches is None:
        return None
    finished = [row[0] for row in batches.select("batch").distinct().orderBy(F.desc("batch")).limit(2).collect()][1:]
    covered = versioned.current_label(spark, f"{base}/compacted") if versioned.read_current(spark, f"{base}/compacted") is not None else None
    if not finished or (covered is not None and finished[0] <= int(covered)):
        return None
    last = finished[0]
    folded = fold_latest(spark, root, keys, columns, order, last)
    return versioned.write_snapshot(folded, f"{base}/compacted", str(last))
