"""Mix the sources of a corpus to target weights as a curriculum over training time.

Each source has a weight schedule over training time t in [0, 1].  Its integral is
the source's share of all words; inverting the cumulative demand turns the n-th word
taken from a source into the moment it is trained on, and documents are sorted by it.
Everything is DataFrame work: one running sum in slices and one range sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
#: Density of a source's schedule at the start of training, by the same turns as the weights;
#: it changes linearly to 2 minus this at the end, so that its mean is 1.
OPENING = (1.5, 1.0, 0.5)
MAX_REPEATS = 3
#: Hash slices of each source: a source of any size is summed in so many tasks.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: (source, source_size, target, turn) from (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share the sum of all sizes; no
    target exceeds ``max_repeats`` times its source, and what is cut off goes to the others by weight.
    With sources ordered by the level at which they fill up, the common level is the greatest of the
    levels that remain after each one.  The table has one row per source.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    ranked = (
        sizes.withColumn("turn", turn)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") + 1).cast("int")))
        .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("filled", F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(every) - F.col("filled")) / F.col("open"))
    )
    return ranked.select("source", "source_size", F.least("cap", F.col("weight") * F.max("level").over(every)).alias("target"), "turn")


def moment(share: Column, opening: Column) -> Column:
    """When a source's schedule has asked for ``share`` of its words: the inverse of the schedule's integral."""
    slope = 2 - 2 * opening
    return 2 * share / (opening + F.sqrt(opening * opening + 2 * slope * share))


def curriculum(docs: DataFrame, size: Column | None = None, weights: tuple[float, ...] = WEIGHTS,
               opening: tuple[float, ...] = OPENING, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Every row of ``docs`` (struct ``row``) with what the mix takes of it, sorted by training position.

    ``docs`` has doc_id, source and text (or ``size`` gives the words).  Result: row, size, source_size,
    target, taken (words, repeats counted) and positions (one moment in [0, 1] per pass).  Documents of a
    source follow each other in hash order, as often as the target asks; the last pass stops inside the
    document where the target is reached, so the words taken equal the rounded target.

    Null or empty texts have size 0, are never taken and come last, as do sources without words.  Null
    sources form one source.  Repeated rows count each.  An empty table gives an empty result.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("source").alias("source"),
        # A name that joins without null handling, so that all steps share one partitioning.
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("name"),
        (size if size is not None else word_count(F.col("text"))).alias("size"), F.xxhash64("doc_id").alias("place"),
    ).withColumn("place", F.xxhash64("place", "size")).withColumn("slice", F.pmod("place", F.lit(SLICES)))
    slices = rows.groupBy("name", "slice").agg(F.sum("size").alias("words"), F.first("source").alias("source"))
    targets = source_targets(slices.groupBy("name").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
                             .select("source", "source_size"), weights, max_repeats)
    targets = targets.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    earlier = Window.partitionBy("name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("name", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("name", "slice").orderBy("place", "row.doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("upto", F.sum("size").over(inside)).join(slices, ["name", "slice"]).join(targets, "name")
        .withColumn("start", F.col("before") + F.col("upto") - F.col("size"))
        .withColumn("demand", F.round("target").cast("long"))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.expr("demand div source_size")).otherwise(F.lit(0)))
        .withColumn("rest", F.greatest(F.lit(0), F.least("size", F.col("demand") - F.col("passes") * F.col("source_size") - F.col("start"))))
        .withColumn("taken", F.col("passes") * F.col("size") + F.col("rest"))
    )
    first = F.element_at(F.array(*[F.lit(float(x)) for x in opening]), (F.col("turn") + 1).cast("int"))
    times = F.when(F.col("size") > 0, F.col("passes") + (F.col("rest") > 0).cast("long")).otherwise(F.lit(0))
    positions = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(max_repeats)), lambda k: k < times),
        lambda k: moment((F.col("start") + k * F.col("source_size")) / F.col("demand"), first))
    return (
        placed.select("row", "size", "source_size", "target", "taken", positions.alias("positions"), "place")
        # Documents that are not taken share the end; their hash places spread them over its partitions.
        .orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "place").drop("place")
    )


def training_order(docs: DataFrame) -> DataFrame:
    """The documents as they are trained on: one row per pass with its position and words, in order of position.

    What the mix adds is one last column, the struct ``training``; if ``docs`` has a column of that name, underscores
    are added until the name is free.  Documents without words (null, empty or blank texts) are never trained on
    and are left out.  Repeated rows are trained on each; an empty table gives an empty result.
    """
    name = "training"
    while name in docs.columns:
        name += "_"
    passes = curriculum(docs).select("row", "size", "taken", F.posexplode("positions").alias("pass", "position"))
    words = F.least("size", F.col("taken") - F.col("pass") * F.col("size"))
    return passes.select("row.*", F.struct("pass", "position", words.alias("words")).alias(name)).orderBy(f"{name}.position")
