"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Documents with equal shingle sets are one text from the start.  Bands of
MinHash minima find candidate texts; of each minimum only the lowest bit is
kept, and counting equal bits gives a similarity, corrected for chance, that
sorts out candidates before their texts are compared in full.

A group of copies is linked through hubs: each text is first compared with the
likeliest hub of its bands, then only texts still apart are compared with each
other.  Pairs inside a group that hangs together already are never listed.  A
parity bitmap of each set keeps the rest few: every shingle two sets do not
share changes at most one bit, so sets with too many unequal bits cannot match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.encoding import small_slices, sole_cache
from lexiscope.session import new_output_dir

# A pair of similarity 0.8 shares no band with a probability of 7 in a million.
BANDS, BAND_ROWS = 30, 5
MINIMA = BANDS * BAND_ROWS
SIMILAR_PERCENT = 80
# Five standard deviations of the estimate below the similarity asked for.
DOUBT = 0.25
PARITY_BITS = 2048
MAX_CACHED = 500_000
SIGNATURE = ("doc_id bigint, n_shingles bigint, set_sum bigint, set_mix bigint, "
             "bits array<bigint>, parity array<bigint>, bands array<bigint>")
RANDOM = np.random.default_rng(7)
FACTORS = RANDOM.integers(1, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = RANDOM.integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED:
            self.clear()
        found = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = found
        return found


WORD_HASHES = WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles; a shorter text is one shingle."""
    # Bytes lower only A-Z, and split at the six ASCII white-space characters.
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.array([WORD_HASHES[word] for word in words], np.uint64)
    size = min(words_per_shingle, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        shingles = mixed(shingles + hashes[place:len(words) - size + 1 + place] * PLACES[place])
    return np.unique(shingles)


def signatures(words_per_shingle: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sole_cache(WORD_HASHES)
    for batch in small_slices(batches):
        sets = [shingle_set(text, words_per_shingle) for text in batch.column(1).to_pylist()]
        sizes = np.array([len(s) for s in sets])
        filled, rows = np.flatnonzero(sizes), len(sets)
        sums, mixes = np.zeros(rows, np.uint64), np.zeros(rows, np.uint64)
        minima = np.zeros((MINIMA, len(filled)), np.uint64)
        if len(filled):
            every, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[filled]
            sums[filled] = np.add.reduceat(every, starts)
            mixes[filled] = np.add.reduceat(mixed(every), starts)
            for i, factor in enumerate(FACTORS):
                minima[i] = np.minimum.reduceat(every * factor, starts)
        minima = mixed(minima).T
        padded = np.zeros((len(filled), -(-MINIMA // 64) * 64), np.uint8)
        padded[:, :MINIMA] = (minima & np.uint64(1)).astype(np.uint8)
        bits = np.packbits(padded, axis=1, bitorder="little").view("<i8")
        owners = np.repeat(np.arange(len(filled)), sizes[filled]) * PARITY_BITS
        flips = np.bincount(owners + (every % np.uint64(PARITY_BITS)).astype(np.int64), minlength=len(filled) * PARITY_BITS) & 1 \
            if len(filled) else np.zeros(0, np.int64)
        parity = np.packbits(flips.astype(np.uint8).reshape(-1, PARITY_BITS), axis=1, bitorder="little").view("<i8")
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(filled), 1))
        for row in range(BAND_ROWS):
            keys = mixed(keys * PLACES[row] + minima[:, row::BAND_ROWS])
        lists = [[None] * rows, [None] * rows, [None] * rows]
        for column, values in zip(lists, (bits, parity, keys.view(np.int64)), strict=True):
            for at, value in zip(filled, values, strict=True):
                column[at] = value
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.array(sums.view(np.int64)), pa.array(mixes.view(np.int64)),
             *(pa.array(x, pa.list_(pa.int64())) for x in lists)],
            ["doc_id", "n_shingles", "set_sum", "set_mix", "bits", "parity", "bands"])


def unequal_bits(left: Column, right: Column, longs: int) -> Column:
    return sum((F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(longs)), F.lit(0))


def estimated_similarity(left: Column, right: Column) -> Column:
    """Similarity from the share of equal lowest bits, half of which agree by chance."""
    return 1 - 2 * unequal_bits(left, right, -(-MINIMA // 64)) / MINIMA


def may_match(percent: int) -> Column:
    """Whether the signatures of sides ``a`` and ``b`` leave room for a similarity of ``percent``."""
    likely = estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= percent / 100 - DOUBT
    differing = unequal_bits(F.col("parity_a"), F.col("parity_b"), PARITY_BITS // 64)
    return likely & (differing * (100 + percent) <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b")))


def confirmed_links(pairs: DataFrame, documents: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets overlap by ``percent`` or more."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sole_cache(WORD_HASHES)
        for batch in small_slices(batches):
            sets = [shingle_set(text, words_per_shingle).view(np.int64) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    sets = documents.join(ids, "doc_id", "left_semi").mapInArrow(shingles, "doc_id bigint, shingles array<bigint>")
    for side in ("b", "a"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.filter(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written to the shared folder and read back, which also ends its lineage."""
    folder = new_output_dir(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, of every id in ``links`` (``a``, ``b``).

    Each round joins every node to its neighbour of lowest random rank, or keeps
    it, and continues on the shrunken graph, so even long chains end soon.
    """
    members = stored(links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id")), "members")
    turn = 0
    while not links.isEmpty():
        rank = [F.struct(F.xxhash64(c, F.lit(turn)), F.col(c).alias("id")) for c in ("a", "b")]
        both = links.select("a", F.least(*rank).alias("low")).union(links.select("b", F.least(*rank)))
        roots = stored(both.groupBy("a").agg(F.min("low").alias("low")).select(F.col("a").alias("old"), F.col("low.id").alias("new")), "roots")
        for column in ("a", "b"):
            links = links.join(roots, links[column] == roots["old"]).drop(column, "old").withColumnRenamed("new", column)
        links = stored(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        members = stored(members.join(roots, members["root"] == roots["old"], "left").select("id", F.coalesce("new", "root").alias("root")), "members")
        turn += 1
    smallest = members.groupBy("root").agg(F.min("id").alias("component"))
    return members.join(smallest, "root").select("id", "component")


def near_duplicate_components(documents: DataFrame, words_per_shingle: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked to.

    Documents are linked when their sets of word shingles, with A-Z lower-cased,
    overlap by at least ``percent`` of their union.  A shorter text is one shingle.
    A document without words, or with a NULL text, is linked with nothing.  Rows
    that share an id are one document with several texts; a row with a NULL id
    takes the component of its exact copies, else NULL.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
    signed = stored(rows.mapInArrow(lambda batches: signatures(words_per_shingle, batches), SIGNATURE), "signatures")
    sets = stored(signed.filter("n_shingles > 0").groupBy("set_sum", "set_mix").agg(F.min("doc_id").alias("id")), "sets")
    texts = stored(signed.filter("n_shingles > 0").join(sets, (F.col("doc_id") == F.col("id")) & (signed["set_sum"] == sets["set_sum"])
                                                        & (signed["set_mix"] == sets["set_mix"])).select("id", "n_shingles", "bits", "parity", "bands"), "texts")
    buckets = texts.select("id", F.explode("bands").alias("band"))
    sketch = ["n_shingles", "bits", "parity"]

    hubs = buckets.groupBy("band").agg(F.min("id").alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
    spokes = buckets.join(hubs, "band").filter("id != a").select("a", F.col("id").alias("b")).distinct()
    for side in ("a", "b"):
        spokes = spokes.join(texts.select(F.col("id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in sketch)), side)
    similarity = estimated_similarity(F.col("bits_a"), F.col("bits_b"))
    likeliest = (spokes.filter(may_match(percent)).select("a", "b", similarity.alias("similarity"))
                 .groupBy("b").agg(F.max_by("a", F.struct("similarity", -F.col("a"))).alias("a")).select("a", "b"))
    links = stored(confirmed_links(stored(likeliest, "candidates"), rows, words_per_shingle, percent), "links")
    groups = stored(connected_components(links), "groups")

    placed = buckets.join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("band")
    apart = stored(placed.join(split, "band").join(texts.select("id", *sketch), "id"), "apart")
    left, right = (apart.select("band", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "component", *sketch))) for side in ("a", "b"))
    pairs = left.join(right, "band").filter((F.col("component_a") < F.col("component_b")) & may_match(percent)) \
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    more = stored(confirmed_links(stored(pairs, "candidates"), rows, words_per_shingle, percent), "links")
    if not more.isEmpty():
        groups = stored(connected_components(links.union(more)), "groups")

    found = sets.join(groups, "id", "left").select("set_sum", "set_mix", F.coalesce("component", "id").alias("component"))
    same = (signed["set_sum"] == found["set_sum"]) & (signed["set_mix"] == found["set_mix"]) & (signed["n_shingles"] > 0)
    return signed.join(found, same, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over four-word shingles, and the one kept of each."""
    found = near_duplicate_components(spark.read.parquet(f"{tables_dir}/documents.parquet"), words_per_shingle=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
