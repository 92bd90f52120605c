"""A unique number for every row of a table whose ids may repeat or be missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.llm.near_duplicates import stored

# monotonically_increasing_id counts within a partition below this bit.
PARTITION_BIT = 33
# Enough of a text to spread the rows of one id; whole texts would be too much for the sampled range bounds.
PREFIX_CHARACTERS = 64


def with_row_keys(documents: DataFrame) -> DataFrame:
    """The documents with a unique ``row_key`` in the order of ``doc_id``, NULL last and ties by text.

    Where no id repeats or is missing, the key is the id.  Otherwise the rows are
    numbered from 0 and stored, so that every later read finds the same keys.
    """
    doc_id = F.col("doc_id").cast("bigint")
    if documents.groupBy(doc_id.alias("id")).count().filter("id is null or count > 1").isEmpty():
        return documents.withColumn("row_key", doc_id)
    others = [name for name, kind in documents.dtypes if name not in ("doc_id", "text") and "map<" not in kind]
    in_order = (documents.repartitionByRange(doc_id.asc_nulls_last(), F.left("text", F.lit(PREFIX_CHARACTERS)))
                .sortWithinPartitions(doc_id.asc_nulls_last(), "text", *others))
    rows = stored(in_order.withColumn("row_key", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("row_key", PARTITION_BIT)
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # A row per partition.
    shifts = rows.groupBy(part.alias("part")).count().select(
        "part", (F.coalesce(before, F.lit(0)) - F.shiftleft("part", PARTITION_BIT)).alias("shift"))
    return (rows.join(F.broadcast(shifts), F.shiftright(rows["row_key"], PARTITION_BIT) == shifts["part"])
            .select(*(rows[name] for name in documents.columns), (rows["row_key"] + shifts["shift"]).alias("row_key")))
