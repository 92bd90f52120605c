"""Token files that give any token without decoding its block.

Ids are stored as directly addressable codes.  Level 0 holds the lowest 8 bits
of every id, level 1 the next 8 bits of those ids that have more, and so on.  A
bitmap marks which entries of a level go on, and a directory of running counts
turns a position in one level into the position in the next, so reading one
token touches a few bytes however large the block is.

Blocks are rows of Parquet files in ascending document order.  Spark commits
the files, so a lost executor leaves no half-written block behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscope.llm.encoding import encoder_in_worker, ids_to_bytes, read_tokenizer, small_slices, tokenizer_path
from lexiscope.session import new_output_dir

CHUNK_BITS = 8
BITS_PER_COUNT = 512
BLOCK_TOKENS = 1 << 20
END_ID = 1
LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("counts", pa.binary())])
BLOCK_SCHEMA = ("shard int, block int, start bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
                "levels array<struct<chunks: binary, more: binary, counts: binary>>")


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a block of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest >> CHUNK_BITS > 0
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more, np.arange(0, len(more), BITS_PER_COUNT), dtype=np.uint32)
        counts = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u4")
        levels.append({"chunks": (rest & 0xFF).astype(np.uint8).tobytes(), "more": bits.tobytes(), "counts": counts.tobytes()})
        rest = rest[more] >> CHUNK_BITS
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        low = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(low), bitorder="little").astype(bool)
        low[more] |= ids << CHUNK_BITS
        ids = low
    return ids


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """One id of a block, read from a few bytes of each level."""
    found, shift = 0, 0
    for level in levels:
        found |= level["chunks"][position] << shift
        if not level["more"][position >> 3] >> (position & 7) & 1:
            break
        start = position // BITS_PER_COUNT
        before = int.from_bytes(level["more"][start * BITS_PER_COUNT // 8:position // 8 + 1], "little")
        before &= (1 << (position - start * BITS_PER_COUNT)) - 1
        position = int.from_bytes(level["counts"][4 * start:4 * start + 4], "little") + before.bit_count()
        shift += CHUNK_BITS
    return found


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> None:
    """Writes every document's ids, then ``end_id``, to ``folder`` in ascending order of ``doc_id``.

    A NULL or empty text is the end token alone.  Repeated ids stand next to each
    other, a NULL id comes first; other columns are not stored.
    """
    model = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder_in_worker(model.value, ids_to_bytes), ids_to_bytes([end_id])
        shard, block, start, doc_ids, encoded, size = 0, 0, 0, [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([start], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([[len(e) // 4 for e in encoded]], pa.list_(pa.int64())),
                 pa.array([encode_levels(np.frombuffer(b"".join(encoded), "<u4"))], pa.list_(LEVEL))],
                ["shard", "block", "start", "doc_ids", "doc_tokens", "levels"])

        for batch in small_slices(batches):
            for shard, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                doc_ids.append(doc_id)
                encoded.append(encode(text) + end)
                size += len(encoded[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield row()
                    block, start, doc_ids, encoded, size = block + 1, start + size, [], [], 0
        if doc_ids:
            yield row()

    numbered = ordered.select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    numbered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(folder)


def token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks of ``folder``, each ``start`` counted from the first token of all files."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda total, n: total + n)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum(tokens).alias("tokens")).select(
        "shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start"))
    # Two numbers per shard, which is one task's share of the documents.
    return blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("start")).drop("shard_start")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian, 32 bits)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, 1):
            start, doc_ids, sizes, levels = (c.to_pylist()[0] for c in batch.columns)
            ids, ends = decode_levels(levels).astype("<u4"), np.cumsum(sizes)
            texts = [ids[end - size:end].tobytes() for end, size in zip(ends, sizes, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(start + ends - np.array(sizes), pa.int64()), pa.array(texts, pa.binary())],
                ["doc_id", "start", "ids"])

    placed = token_blocks(spark, folder).select("start", "doc_ids", "doc_tokens", "levels")
    return placed.mapInArrow(documents, "doc_id bigint, start bigint, ids binary")


def read_tokens(spark: SparkSession, folder: str, places: DataFrame) -> DataFrame:
    """Adds ``token`` to distinct ``places``: ``doc_id`` and ``position`` within its document, from 0.

    Only the bytes of the tokens asked for are decoded.  Places that do not exist
    give no row; an id on several documents gives a row for each.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    documents = blocks.select("shard", "block", F.posexplode(F.arrays_zip("doc_ids", "doc_tokens")).alias("nth", "of")).select(
        "shard", "block", "nth", F.col("of.doc_ids").alias("doc_id"), F.col("of.doc_tokens").alias("tokens"))
    asked = (places.select("doc_id", "position").distinct().join(documents, "doc_id").filter("position >= 0 and position < tokens")
             .groupBy("shard", "block").agg(F.collect_list(F.struct("doc_id", "position", "nth")).alias("asked")))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, 1):
            asked, sizes, levels = (column.to_pylist()[0] for column in batch.columns)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": a["doc_id"], "position": a["position"],
                  "token": token_at(levels, int(ends[a["nth"]]) - sizes[a["nth"]] + a["position"])} for a in asked],
                pa.schema([("doc_id", pa.int64()), ("position", pa.int64()), ("token", pa.int64())]))

    return blocks.join(asked, ["shard", "block"]).select("asked", "doc_tokens", "levels").mapInArrow(
        tokens, "doc_id bigint, position bigint, token bigint")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back and gives each one's place and checksum."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_output_dir(spark, "token-files")
    write_token_files(documents, tokenizer_path("word_bpe_49k.json"), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
