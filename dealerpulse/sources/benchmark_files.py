"""Peer-benchmark Parquet files below a folder prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealerpulse.sources.schemas import PEER_BENCHMARK_FILE


def scan_benchmark_parquet(spark: SparkSession, prefix: str) -> DataFrame:
    """Every readable ``*.parquet`` file at any depth below ``prefix``, under the benchmark schema.

    Other files are filtered by name; unreadable ones (empty or corrupt) are
    skipped by the reader.  The schema is given, so no file is opened on the
    driver for inference.
    """
    return (
        spark.read.schema(PEER_BENCHMARK_FILE)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("ignoreCorruptFiles", "true")
        .parquet(prefix)
    )
