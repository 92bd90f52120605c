"""Approximate nearest neighbours with a forest of random-projection trees.

A tree splits space by planes half-way between two random vectors.  A query
walks all trees through one priority queue, which always opens the leaf whose
planes it lies closest to, and the vectors of the opened leaves are ranked
exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscope.llm.vectors import best_rows, matrix, usable_vectors

NEIGHBOURS = 5
TREES = 16
DEPTH = 8
# Of TREES * 2 ** DEPTH leaves; what a recall above 0.9 takes on vectors without clusters.
LEAVES_OPENED = 320
# The planes are drawn from at most so many vectors; every vector is indexed.
SAMPLED_VECTORS = 8192
# Leaves next to each other are searched together, in blocks of at most about this many vectors.
LEAVES_PER_GROUP = 16
VECTORS_PER_BLOCK = 16_384
ROUNDING = 1e-9
RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


class Tree(NamedTuple):
    """A full binary tree in heap order: the normal and offset of every plane, and which leaves the sample fills."""

    normals: np.ndarray
    offsets: np.ndarray
    filled: np.ndarray

    def leaves(self, unit: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector."""
        node = np.zeros(len(unit), np.int64)
        while len(node) and node[0] < len(self.normals):
            node = 2 * node + 1 + (np.einsum("ij,ij->i", unit, self.normals[node]) > self.offsets[node])
        return node - len(self.normals)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow for very large or small components."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True) if len(vectors) else vectors
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True) if len(vectors) else vectors


def grow_tree(sample: np.ndarray, depth: int, seed: int) -> Tree:
    random = np.random.default_rng(seed)
    normals, offsets, level = [], [], [sample]
    for _ in range(depth):
        below = []
        for part in level:
            normal = np.subtract(*part[random.choice(len(part), 2, replace=False)]) if len(part) > 1 else np.zeros(sample.shape[1])
            if not normal.any():
                normal = random.normal(size=sample.shape[1])
            side = part @ (normal / np.linalg.norm(normal))
            offset = np.median(side) if len(part) else 0.0
            normals.append(normal / np.linalg.norm(normal))
            offsets.append(offset)
            below += [part[side <= offset], part[side > offset]]
        level = below
    return Tree(np.array(normals), np.array(offsets), np.array([len(part) > 0 for part in level]))


def opened_leaves(forest: list[Tree], unit: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The leaves of all trees nearest to one query, as (tree, leaf), until ``count`` of them hold sampled vectors."""
    margins = [tree.normals @ unit - tree.offsets for tree in forest]
    planes, found, filled = len(forest[0].normals), [], 0
    queue = [(0.0, tree, 0) for tree in range(len(forest))]
    while queue and filled < count:
        distance, tree, node = heapq.heappop(queue)
        while node < planes:
            margin = margins[tree][node]
            near = 2 * node + 1 + int(margin > 0)
            heapq.heappush(queue, (max(distance, abs(margin)), tree, 4 * node + 3 - near))
            node = near
        found.append((tree, node - planes))
        filled += int(forest[tree].filled[node - planes])
    return found


def nearest_in_leaf(k: int, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
    """Each query's ``k`` nearest vectors of one leaf by exact cosine, itself left out."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    last = np.partition(rough, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(queries), -2.0)
    query, row = np.nonzero((rough >= last[:, None] - ROUNDING) & (rough > -np.inf))
    scores = (queries[query] * vectors[row]).sum(axis=1)
    best = best_rows(query, ids[row], scores, k)
    return pa.Table.from_arrays([query_ids[query[best]], ids[row[best]], scores[best]], schema=RESULT)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, trees: int = TREES, depth: int = DEPTH,
                       leaves_opened: int = LEAVES_OPENED, seed: int = 0) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs hold ``vec_id`` and ``embedding``; a query never finds its own
    id.  Vectors that are NULL or zero, hold a NULL or non-finite component, or
    have another length than most take no part.  Equal scores go to the smaller
    id; repeated rows count once.  Opening every leaf gives the exact answer.
    """
    spark = vectors.sparkSession
    zero_free = F.exists("vector", lambda x: x != 0)
    rows, asked = (side.filter(zero_free) for side in usable_vectors(vectors, queries))
    total = rows.count()
    sample = rows if total <= SAMPLED_VECTORS else rows.sample(0.9 * SAMPLED_VECTORS / total, seed=seed)
    drawn = np.array([r.vector for r in sample.select("vector").limit(SAMPLED_VECTORS).collect()])
    if not len(drawn):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    forest = spark.sparkContext.broadcast([grow_tree(unit_rows(drawn), depth, seed + t) for t in range(trees)])
    groups, blocks = 2 ** depth // LEAVES_PER_GROUP or 1, -(-total * LEAVES_PER_GROUP // (VECTORS_PER_BLOCK << depth))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = unit_rows(matrix(batch.column(1)))
            for number, tree in enumerate(forest.value):
                leaf = tree.leaves(unit)
                yield pa.RecordBatch.from_arrays([pa.array(number * groups + leaf // LEAVES_PER_GROUP), pa.array(leaf), *batch.columns],
                                                 ["leaves", "leaf", "vec_id", "vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = unit_rows(matrix(batch.column(1)))
            for at in range(batch.num_rows):
                opened: dict[int, list[int]] = {}
                for tree, leaf in opened_leaves(forest.value, unit[at], leaves_opened):
                    opened.setdefault(tree * groups + leaf // LEAVES_PER_GROUP, []).append(leaf)
                one = batch.slice(at, 1).take(pa.array([0] * len(opened)))
                yield pa.RecordBatch.from_arrays([pa.array(opened.keys(), pa.int64()), pa.array(opened.values(), pa.list_(pa.int64())), *one.columns],
                                                 ["leaves", "opened", "vec_id", "vector"])

    def rank(asking: pa.Table, indexed: pa.Table) -> pa.Table:
        if not asking.num_rows or not indexed.num_rows:
            return RESULT.empty_table()
        of, leaves = indexed["leaf"].to_numpy(), asking["opened"].combine_chunks()
        asker = np.repeat(np.arange(len(leaves)), leaves.value_lengths().to_numpy())
        wanted, query_ids, ids = leaves.flatten().to_numpy(), asking["vec_id"].to_numpy(), indexed["vec_id"].to_numpy()
        queries, vectors = unit_rows(matrix(asking["vector"])), unit_rows(matrix(indexed["vector"]))
        found = [RESULT.empty_table()]
        for leaf in np.unique(wanted):
            inside, askers = np.flatnonzero(of == leaf), asker[wanted == leaf]
            for at in range(0, len(askers) if len(inside) else 0, 64):
                some = askers[at:at + 64]
                found.append(nearest_in_leaf(k, query_ids[some], queries[some], ids[inside], vectors[inside]))
        every = pa.concat_tables(found)
        return every.take(pa.array(best_rows(every["query_id"].to_numpy(), every["vec_id"].to_numpy(), every["score"].to_numpy(), k)))

    leaf_rows = rows.dropDuplicates(["vec_id"]).mapInArrow(index, "leaves bigint, leaf bigint, vec_id bigint, vector array<double>") \
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    leaf_queries = asked.dropDuplicates(["vec_id"]).mapInArrow(search, "leaves bigint, opened array<bigint>, vec_id bigint, vector array<double>") \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    ranked = leaf_queries.groupBy("leaves", "block").cogroup(leaf_rows.groupBy("leaves", "block")).applyInArrow(
        rank, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (ranked.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
