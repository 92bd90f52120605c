"""Exact top-k search by inner product, a block of dimensions at a time.

Vectors lie in vertical layout, one array per dimension.  A query adds up its
strongest dimensions first and, after each block of them, drops every vector
that cannot reach the best ``k`` even if all its remaining mass pointed the
query's way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscope.llm.vectors import best_rows, matrix, usable_vectors

BEST = 10
STEPS = 1024
DIMENSIONS_AT_ONCE = 8
VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024
RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def best_products(query: np.ndarray, columns: np.ndarray, masses: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and inner products of all vectors that may be among the ``k`` best.

    ``columns`` holds a row per dimension, ``masses`` each vector's squared length.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    alive, partial, rest = np.arange(columns.shape[1]), np.zeros(columns.shape[1], np.int64), masses
    mass = float((query.astype(np.float64) ** 2).sum())
    for at in range(0, len(order), DIMENSIONS_AT_ONCE):
        block = order[at:at + DIMENSIONS_AT_ONCE]
        part = columns[block][:, alive]
        partial = partial + query[block] @ part
        rest = rest - (part.astype(np.float64) ** 2).sum(axis=0)
        mass -= float((query[block].astype(np.float64) ** 2).sum())
        if len(alive) > k and at + DIMENSIONS_AT_ONCE < len(order):
            # A little more than the Cauchy-Schwarz bound, to be safe against rounding.
            reach = np.sqrt(max(mass, 0.0) * np.maximum(rest, 0.0)) * (1 + 1e-9) + 1
            kept = partial + reach >= np.partition(partial - reach, -k)[-k]
            alive, partial, rest = alive[kept], partial[kept], rest[kept]
    return alive, partial


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components become ``floor(1024 * x)``, so scores are whole numbers and ties
    are real; they go to the smaller id.  A query never finds its own id.  NULL
    vectors and those with a NULL or non-finite component, or of another length
    than most, take no part; a zero vector does.  Repeated rows count once.

    Every query meets every vector, in blocks of bounded size.
    """
    whole = F.transform("vector", lambda x: F.floor(x * STEPS).cast("bigint")).alias("vector")
    rows, asked = (side.dropDuplicates(["vec_id"]).select("vec_id", whole) for side in usable_vectors(vectors, queries))
    row_blocks = max(1, -(-rows.count() // VECTORS_PER_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))

    def search(asking: pa.Table, block: pa.Table) -> pa.Table:
        if not asking.num_rows or not block.num_rows:
            return RESULT.empty_table()
        columns, ids = np.ascontiguousarray(matrix(block["vector"]).T), block["vec_id"].to_numpy()
        masses, found = (columns.astype(np.float64) ** 2).sum(axis=0), [RESULT.empty_table()]
        for query_id, query in zip(asking["vec_id"].to_pylist(), matrix(asking["vector"]), strict=True):
            # One more than asked for, as the query itself may be among them.
            at, scores = best_products(query, columns, masses, k + 1)
            others = ids[at] != query_id
            at, scores = at[others], scores[others]
            best = best_rows(np.zeros(len(at), np.int64), ids[at], scores, k)
            found.append(pa.Table.from_arrays([np.full(len(best), query_id), ids[at[best]], scores[best]], schema=RESULT))
        return pa.concat_tables(found)

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    pairs = dealt(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy("row_block", "query_block").cogroup(
        dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy("row_block", "query_block"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.applyInArrow(search, "query_id bigint, vec_id bigint, score bigint").withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return exact_top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
