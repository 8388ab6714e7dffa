"""Dimension layer: routing rules, column-by-column merges and rule-routed
dimension tables.

A dimension row is merged from its change history cell by cell: a delete
removes the row and forgets its cells; any other change overwrites each cell
whose new value is neither null nor ''.  The merge is two partial aggregates,
one per cell (last non-empty value and its position) and one per key (last
delete and last change), joined on the key after both have shrunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstream.operators.joins import bounded_broadcast
from tillstream.sources.cdc import ROW_OPS, image, nonempty

RULE_DIM_FIELDS = ("source_table", "sink_table", "sink_family", "sink_columns", "sink_row_key")
RULE_FACT_FIELDS = ("source_table", "source_type", "sink_table", "sink_columns")
# Spelled-out change types some rule rows use, and the op letters they mean.
SOURCE_TYPE_SPELLINGS = {"insert": "c", "update": "u", "delete": "d"}


def normalised_source_type(c: Column) -> Column:
    out = c
    for word, op in SOURCE_TYPE_SPELLINGS.items():
        out = F.when(c == word, F.lit(op)).otherwise(out)
    return out


def rule_changes(rule_cdc: DataFrame, rule_table: str, fields) -> DataFrame:
    """Rule changes of one rule table with their image fields lifted."""
    rows = rule_cdc.where(F.col("is_object") & (F.col("source_table") == rule_table))
    img = image()
    return rows.select("seq", "op", "ts_ms", *[img[f].alias(f) for f in fields])


def current_rules(rule_cdc: DataFrame, rule_table: str, fields, keys) -> DataFrame:
    """Live rules: per key the last change by ``seq`` wins; a delete removes it."""
    rows = rule_changes(rule_cdc, rule_table, fields)
    if "source_type" in fields:
        rows = rows.withColumn("source_type", normalised_source_type(F.col("source_type")))
    last = rows.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(
        F.max_by(F.struct("op", *[f for f in fields if f not in keys]), "seq").alias("v"))
    return last.where(F.col("v.op") != "d").select(*keys, *[F.col(f"v.{f}").alias(f) for f in fields if f not in keys])


def current_dim_rules(rule_cdc: DataFrame) -> DataFrame:
    return current_rules(rule_cdc, "table_process_dim", RULE_DIM_FIELDS, ["source_table"]).select(*RULE_DIM_FIELDS)


def current_fact_rules(rule_cdc: DataFrame) -> DataFrame:
    return current_rules(rule_cdc, "table_process_dwd", RULE_FACT_FIELDS,
                         ["source_table", "source_type"]).select(*RULE_FACT_FIELDS)


def fact_rule_versions(rule_cdc: DataFrame) -> DataFrame:
    """Each fact rule version with the span of change times it governs.

    The rule live at time t for a key is its last change by ``seq`` among those
    with ``ts_ms <= t``.  Version i therefore governs ``[ts_i, min ts of the
    later versions)``; the spans of a key never overlap.  The window runs over
    the rule log, which holds a handful of rows per key.
    """
    rows = rule_changes(rule_cdc, "table_process_dwd", RULE_FACT_FIELDS).withColumn(
        "source_type", normalised_source_type(F.col("source_type"))).where(F.col("source_table").isNotNull())
    later = Window.partitionBy("source_table", "source_type").orderBy(F.col("seq").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    return rows.select("source_table", "source_type", "sink_table", "sink_columns", "op",
                       F.col("ts_ms").alias("valid_from"), F.min("ts_ms").over(later).alias("valid_to"))


def keep_listed(img: Column, columns_csv: Column) -> Column:
    """The image restricted to the keys listed in a comma-separated rule column (no trimming)."""
    return F.map_filter(img, lambda k, v: F.array_contains(F.split(columns_csv, ","), k))


def merge_cells(changes: DataFrame, keys, apply_deletes: bool = True, keep_markers: bool = False) -> DataFrame:
    """Merge keyed change images cell by cell.

    ``changes`` has the key columns, ``op``, ``img`` (``map<string,string>``)
    and an order column ``ord``.  Returns the keys and ``cells``; with
    ``apply_deletes`` a delete removes the row and forgets its cells.  With
    ``keep_markers`` deleted keys stay as rows flagged ``deleted`` (empty
    cells), so a replay of older changes cannot revive them.
    """
    keys = list(keys)
    is_delete = (F.col("op") == "d") if apply_deletes else F.lit(False)
    per_key = changes.groupBy(*keys).agg(
        F.max(F.when(is_delete, F.col("ord"))).alias("last_delete"),
        F.max(F.when(~is_delete, F.col("ord"))).alias("last_change"),
    ).withColumn("deleted", F.col("last_change").isNull() | (
        F.col("last_delete").isNotNull() & (F.col("last_delete") > F.col("last_change"))))
    if not keep_markers:
        per_key = per_key.where(~F.col("deleted"))
    cells = changes.where(~is_delete).select(*keys, "ord", F.explode("img").alias("field", "value")).where(
        F.col("value").isNotNull() & (F.col("value") != "")).groupBy(*keys, "field").agg(
        F.max_by(F.struct("ord", "value"), "ord").alias("v"))
    joined = per_key.join(cells, keys, "left")
    live = F.col("v").isNotNull() & (F.col("last_delete").isNull() | (F.col("v.ord") > F.col("last_delete")))
    live = live & ~F.col("deleted")
    merged = joined.groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.when(live, F.struct(F.col("field").alias("key"), F.col("v.value").alias("value"))))).alias("cells"),
        F.first("deleted").alias("deleted"))
    return merged


def source_key(table_col: Column) -> Column:
    """Business key of a dimension source row: ``dic_code`` for the dictionary, else ``id``."""
    img = image()
    return F.when(table_col == "base_dic", img["dic_code"]).otherwise(img["id"])


def merge_dim_state(dim_cdc: DataFrame) -> DataFrame:
    """Every dimension source key with its merged cells and a delete marker."""
    rows = dim_cdc.where(F.col("is_object") & F.col("op").isin(*ROW_OPS)).select(
        "source_table", source_key(F.col("source_table")).alias("row_key"), "op",
        image().alias("img"), F.col("seq").alias("ord"))
    rows = rows.where(F.col("row_key").isNotNull() & F.col("source_table").isNotNull())
    return merge_cells(rows, ["source_table", "row_key"], keep_markers=True).select(
        "source_table", "row_key", "cells", "deleted")


def merge_dim_changes(dim_cdc: DataFrame) -> DataFrame:
    """Current state of every dimension source row: ``source_table, row_key, cells``."""
    return merge_dim_state(dim_cdc).where(~F.col("deleted")).select("source_table", "row_key", "cells")


def dim_rows(merged: DataFrame, table: str, fields) -> DataFrame:
    """Typed view of one merged dimension source table: ``row_key`` plus fields as text."""
    return merged.where(F.col("source_table") == table).select(
        F.col("row_key").alias("id"), *[F.col("cells")[f].alias(f) for f in fields])


def routed_dim_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Changes matched to the live rule of their source table, pruned to the
    rule's columns.  ``changes`` carries ``log`` (which change log) and
    ``seq``; the order within a key is ``(log, seq)``."""
    rows = changes.where((F.col("db") == "shop") & F.col("op").isin(*ROW_OPS) & nonempty(image())).select(
        "log", "seq", "source_table", "op", image().alias("img"))
    routed = rows.join(rules, "source_table")
    return routed.select(
        "sink_table",
        F.col("img")[F.col("sink_row_key")].alias("row_key"),
        "op",
        keep_listed(F.col("img"), F.col("sink_columns")).alias("img"),
        F.struct("log", "seq").alias("ord"),
    ).where(F.col("row_key").isNotNull())


def dim_tables(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule-routed dimension tables: ``sink_table, row_key, cells``.

    Changes join rules on the source table, a key with a handful of values
    of which one may carry a third of all changes; the rules (one row per
    table) are therefore broadcast after a size check, never shuffled against.
    """
    routed = routed_dim_changes(changes, bounded_broadcast(rules, 10_000))
    return merge_cells(routed, ["sink_table", "row_key"]).select("sink_table", "row_key", "cells")


def with_empty_tables(tables: DataFrame, rules: DataFrame) -> DataFrame:
    """``tables`` with one keyless row for each live rule, so that a table is there before it has rows."""
    keyless = rules.select("sink_table", F.lit(None).cast("string").alias("row_key"), F.create_map().cast("map<string,string>").alias("cells"))
    return tables.unionByName(keyless.where(F.col("sink_table").isNotNull()))


def hashed_key_rows(dim_cdc: DataFrame, table: str = "sku_info", key_field: str = "id") -> DataFrame:
    """Dimension rows keyed by the MD5 of the business key; deletes ignored and
    every non-empty field kept, so writes spread evenly over row keys."""
    rows = dim_cdc.where(F.col("is_object") & (F.col("source_table") == table)
                         & F.col("op").isin("r", "c", "u") & nonempty(F.col("after")))
    rows = rows.select(
        F.md5(F.col("after")[key_field]).alias("row_key"), F.col("after")[key_field].alias("id"),
        "op", F.col("after").alias("img"), F.col("seq").alias("ord")).where(F.col("id").isNotNull())
    merged = merge_cells(rows.drop("id"), ["row_key"], apply_deletes=False)
    ids = rows.groupBy("row_key").agg(F.max_by("id", "ord").alias("id"))
    return merged.join(ids, "row_key").select("row_key", "id", "cells")


def category_hierarchy(merged: DataFrame) -> DataFrame:
    """Level-3 categories with their level-2 and level-1 names (inner joins)."""
    c3 = dim_rows(merged, "base_category3", ("name", "category2_id")).select(
        F.col("id").try_cast("bigint").alias("id"), F.col("name").alias("b3name"),
        F.col("category2_id").try_cast("bigint").alias("category2_id"))
    c2 = dim_rows(merged, "base_category2", ("name", "category1_id")).select(
        F.col("id").try_cast("bigint").alias("category2_id"), F.col("name").alias("b2name"),
        F.col("category1_id").try_cast("bigint").alias("category1_id"))
    c1 = dim_rows(merged, "base_category1", ("name",)).select(
        F.col("id").try_cast("bigint").alias("category1_id"), F.col("name").alias("b1name"))
    return c3.join(c2, "category2_id").join(c1, "category1_id").select(
        "id", "b3name", "category2_id", "b2name", "category1_id", "b1name")


def read_dim(tables: DataFrame, sink_table: str, keys: DataFrame | None = None, limit: int | None = None
             ) -> DataFrame:
    """Rows of one routed dimension table: those whose key is in ``keys`` (a
    one-column frame, semi-joined, so only matching rows move), or the first
    ``limit`` rows by key."""
    rows = tables.where(F.col("sink_table") == sink_table).select("row_key", "cells")
    if keys is not None:
        rows = rows.join(keys.select(F.col(keys.columns[0]).alias("row_key")).distinct(), "row_key", "left_semi")
    if limit is not None:
        rows = rows.orderBy("row_key").limit(limit)
    return rows


def dim_row_count(tables: DataFrame, sink_table: str) -> int:
    return tables.where(F.col("sink_table") == sink_table).count()
