"""Shared handling of vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``vec_id`` and ``vector`` of the rows of both tables with finite components only, in the most common length of ``vectors``."""
    rows, asked = finite_vectors(vectors), finite_vectors(queries)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usual = F.size("vector") == (lengths.length if lengths else 0)
    return rows.filter(usual), asked.filter(usual)


def finite_vectors(vectors: DataFrame) -> DataFrame:
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
            .filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix with a row each."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1) if len(lists) else np.zeros((0, 0))


def best_rows(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller id, best first."""
    order = np.lexsort((ids, -scores, query))
    starts = np.flatnonzero(np.r_[True, np.diff(query[order]) != 0]) if len(order) else np.zeros(0, int)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]
