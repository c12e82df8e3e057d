"""Tables that cut lineage: written once to the cluster's shared folder and read back from there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealerpulse.session import new_work_dir


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and return the stored table.

    What is computed from the result survives the loss of any executor without computing ``df`` again.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pass_few_texts(spark: SparkSession, documents: int = 500) -> None:
    """Let the session pass at most so many rows at once to Python.

    Spark's default of 10,000 suits short rows; of documents it would be hundreds of megabytes on both sides.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(name, str(min(documents, int(spark.conf.get(name)))))
