"""Read crosswalks kept as nested JSON dictionaries into crosswalk piece rows.

Two shapes are read:

* sector dictionaries: ``{parent: {inventory: [label, ...]}}``;
* subsector dictionaries: ``{scheme: {parent: {subsector: {inventory: [label, ...]}}}}``.

Each file is small reference data, read whole as one text value, parsed
with ``from_json`` into nested maps and unfolded with ``posexplode``, so file
order is kept: ``ord`` numbers the (parent, subsector, inventory) lists in
the order they are written, ``pos`` is a label's place in its list.  The
result has the columns of ``operators.crosswalk.crosswalk_pieces`` and feeds
the same mapping operators; lists are arrays already, so nothing is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgspark.operators.crosswalk import CROSSWALK_COLUMNS

LABELS = T.ArrayType(T.StringType())
BY_INVENTORY = T.MapType(T.StringType(), LABELS)
SECTOR_DICTIONARY = T.MapType(T.StringType(), BY_INVENTORY)
SUBSECTOR_DICTIONARY = T.MapType(T.StringType(), T.MapType(T.StringType(), T.MapType(T.StringType(), BY_INVENTORY)))


def _read_whole(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, wholetext=True).select(F.col("value"), F.col("_metadata.file_path").alias("file"))


def _finish(rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """Number the lists in file order and unfold their labels."""
    numbered = rows.withColumn("ord", F.row_number().over(Window.orderBy("file", *order_cols)).cast("int"))
    pieces = numbered.select(
        "scheme", "reporting_entity", "parent_sector", "subsector", "ord",
        F.posexplode("labels").alias("p", "label"),
    )
    return (
        pieces.where(F.col("label").isNotNull() & (F.col("label") != ""))
        .withColumn("pos", (F.col("p") + 1).cast("int"))
        .select(*CROSSWALK_COLUMNS)
    )


def read_sector_dictionary(spark: SparkSession, path: str, scheme: str = "shared") -> DataFrame:
    """Sector-level crosswalk pieces (null subsector) from ``{parent: {inventory: [labels]}}`` files."""
    doc = _read_whole(spark, path).select("file", F.from_json("value", SECTOR_DICTIONARY).alias("d"))
    parents = doc.select("file", F.posexplode("d").alias("p_pos", "parent_sector", "by_inventory"))
    lists = parents.select(
        "file", "p_pos", "parent_sector", F.posexplode("by_inventory").alias("i_pos", "reporting_entity", "labels")
    )
    rows = lists.select(
        F.lit(scheme).alias("scheme"),
        "reporting_entity",
        "parent_sector",
        F.lit(None).cast("string").alias("subsector"),
        "labels",
        "file",
        "p_pos",
        "i_pos",
    )
    return _finish(rows, ["p_pos", "i_pos"])


def read_subsector_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Subsector-level crosswalk pieces from ``{scheme: {parent: {subsector: {inventory: [labels]}}}}`` files."""
    doc = _read_whole(spark, path).select("file", F.from_json("value", SUBSECTOR_DICTIONARY).alias("d"))
    schemes = doc.select("file", F.posexplode("d").alias("s_pos", "scheme", "by_parent"))
    parents = schemes.select("file", "s_pos", "scheme", F.posexplode("by_parent").alias("p_pos", "parent_sector", "by_sub"))
    subs = parents.select(
        "file", "s_pos", "scheme", "p_pos", "parent_sector", F.posexplode("by_sub").alias("u_pos", "subsector", "by_inventory")
    )
    lists = subs.select(
        "file", "s_pos", "scheme", "p_pos", "parent_sector", "u_pos", "subsector",
        F.posexplode("by_inventory").alias("i_pos", "reporting_entity", "labels"),
    )
    return _finish(lists, ["s_pos", "p_pos", "u_pos", "i_pos"])
