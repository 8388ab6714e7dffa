"""Steps in Python are spread over the cluster, however small their rows are."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillstream.operators.state import in_order


def test_small_rows_are_not_left_to_one_task(spark):
    rows = spark.range(400).select(F.col("id").alias("seq"), (F.col("id") % 40).cast("string").alias("key"))
    dealt = in_order(rows, "key").withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in dealt}) == 4
    assert len({(r.task, r.key) for r in dealt}) == 40
    for task in range(4):
        got = [(r.key, r.seq) for r in dealt if r.task == task]
        assert got == sorted(got)
