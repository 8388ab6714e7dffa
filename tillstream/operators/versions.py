"""The history of dimension rows: every version with the period it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import as_timestamp
from tillstream.operators.dims import source_key
from tillstream.sources.cdc import ROW_OPS, image

KEY = ("source_table", "row_key")


def dim_versions(dim_cdc: DataFrame) -> DataFrame:
    """One row per version of each dimension row, merged cell by cell as the current table is.

    A version opens when a change creates the row or alters one of its cells, and ends with the next one or a
    delete; numbers count on after a delete.  Cells are followed one by one: each value holds from the change that
    set it to the one that replaced it, and a version has the values that held when it opened.
    """
    rows = dim_cdc.where(F.col("is_object") & F.col("op").isin(*ROW_OPS)).select(
        "source_table", source_key(F.col("source_table")).alias("row_key"), "seq", "ts_ms", (F.col("op") == "d").alias("gone"), image().alias("img"))
    rows = rows.where(F.col("row_key").isNotNull() & F.col("source_table").isNotNull())
    in_order = Window.partitionBy(*KEY).orderBy("seq")
    # A life lasts from one delete to the next; nothing is carried over.
    rows = rows.withColumn("life", F.count_if("gone").over(in_order))
    alive = rows.where(~F.col("gone"))

    of_cell = Window.partitionBy(*KEY, "life", "field").orderBy("seq")
    cells = alive.select(*KEY, "life", "seq", F.explode("img").alias("field", "value")).where(F.col("value") != "")
    cells = cells.withColumn("before", F.lag("value").over(of_cell)).where(~F.col("value").eqNullSafe(F.col("before")))
    cells = cells.select(*KEY, "life", "field", "value", F.col("seq").alias("since"), F.lead("seq").over(of_cell).alias("until"))

    altered = cells.select(*KEY, F.col("since").alias("seq")).distinct().withColumn("alters", F.lit(True))
    first = F.row_number().over(Window.partitionBy(*KEY, "life", "gone").orderBy("seq")) == 1
    events = rows.withColumn("first", first).join(altered, [*KEY, "seq"], "left")
    opens = ~F.col("gone") & (F.col("first") | F.col("alters").isNotNull())
    events = events.withColumn("opens", opens).where(F.col("opens") | F.col("gone"))
    versions = events.select(
        *KEY, "life", "seq", "opens", F.count_if("opens").over(in_order).cast("int").alias("version"), F.col("ts_ms").alias("from_ms"),
        F.lead("ts_ms").over(in_order).alias("to_ms"), F.lead("seq").over(in_order).isNull().alias("is_current")).where("opens").drop("opens")

    held = versions.join(cells, [*KEY, "life"], "left").groupBy(*KEY, "version", "seq", "from_ms", "to_ms", "is_current").agg(F.map_from_entries(F.collect_list(F.when(
        (F.col("since") <= F.col("seq")) & (F.col("until").isNull() | (F.col("until") > F.col("seq"))), F.struct("field", "value")))).alias("cells"))
    return held.select(*KEY, "version", "cells", "seq", as_timestamp("from_ms").alias("valid_from"), as_timestamp("to_ms").alias("valid_to"), "is_current")
