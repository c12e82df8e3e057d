"""ntile_by equals Spark's ntile window on generated rows with ties, a hot group, a NULL group and tiny groups."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealerpulse.functions.frames import ntile_by


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("tiles", [3, 7])
def test_matches_window_ntile(spark, descending, tiles):
    rows = spark.range(20000).select(
        F.col("id").cast("string").alias("code"),
        # one group holds a third of the rows; one group is NULL; the rest are small
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("g"), (F.col("id") % 50).cast("string"))).alias("grp"),
        # heavy ties: only 40 distinct values, a tenth of them the same sentinel
        F.when(F.col("id") % 10 == 0, F.lit(-999999.0)).otherwise((F.col("id") * 7919 % 40).cast("double")).alias("v"),
    ).union(spark.createDataFrame([("solo", "single", 1.0)], "code string, grp string, v double"))
    order = F.col("v").desc() if descending else F.col("v").asc()
    want = rows.withColumn("tile", F.ntile(tiles).over(Window.partitionBy("grp").orderBy(order, F.col("code").asc())))
    got = ntile_by(rows, tiles, F.col("v"), descending, [F.col("code").asc()], partition=["grp"])
    diff = want.select("code", "tile").exceptAll(got.select("code", "tile"))
    assert diff.count() == 0
    assert got.count() == rows.count()


def test_global_tiles_without_partition(spark):
    rows = spark.range(1001).select(F.col("id").alias("code"), (F.col("id") % 13).cast("double").alias("v"))
    want = rows.withColumn("tile", F.ntile(3).over(Window.orderBy(F.col("v").desc(), F.col("code").asc())))
    got = ntile_by(rows, 3, F.col("v"), True, [F.col("code").asc()])
    assert want.exceptAll(got.select(*want.columns)).count() == 0
