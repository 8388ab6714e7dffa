"""Tables written between the steps of one job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.session import run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(table: DataFrame) -> DataFrame:
    """``table`` as written to a new folder of the shared one, without the shuffle files that led to it.

    Later steps read what is written, also after the loss of an executor, so Spark may
    delete these files at once instead of when the driver next collects garbage.
    """
    spark = table.sparkSession
    path = run_dir(spark, "steps")
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        table.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(table.schema).parquet(path)
