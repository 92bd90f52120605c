"""Mixing sources to target weights by Sainte-Lague apportionment of equal blocks of words.

Documents are dealt into shards.  The blocks that a shard gives to the mix go one
after the other to the source with the highest quotient ``words wanted / (1, 3,
5, ...)``.  A source's documents in the shard are shuffled by the seed, laid end
to end and cut into blocks of the same size, and the mix takes the first ones,
as many as the source has won.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscope.session import new_output_dir

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 8
DOCUMENTS_PER_SHARD = 2048
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """Adds ``target`` and ``place`` (from 1) to a table of ``source``, ``source_size`` and ``documents``.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share
    ``total_share`` of all words by weight.  No target exceeds MOST_REPEATS times
    its source; what is cut off goes to the others by weight.  Sources reach that
    limit in the order of limit / weight, so running sums find which ones do.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    turn = (F.col("place") - 1) % len(weights) + 1
    weighed = (sources.withColumn("place", F.row_number().over(in_order))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
               .withColumn("limit", MOST_REPEATS * F.col("source_size"))
               .withColumn("total", total_share * F.sum("source_size").over(everything)))
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    full = weighed.withColumn("full", F.col("limit") / F.col("weight") <= level)
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0))
    sharing = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(left * F.col("weight") / sharing).cast("double")
    return full.select("source", "place", "source_size", "documents", target.alias("target"))


def block_quotas(shares: DataFrame) -> DataFrame:
    """``shard``, ``place`` and ``blocks`` won, from a table of ``shard``, ``place`` and ``wanted`` words.

    A shard has as many blocks as its wanted words fill.  With n sources and b
    blocks, what a source wins by plain rounding of its share of b - n / 2 blocks
    is certain, and nobody wins more than by rounding that of b + n / 2.  Only
    the blocks in between, about two a source, are listed and ranked by quotient.
    """
    shard = Window.partitionBy("shard")
    wanted = F.sum("wanted").over(shard)
    half = F.count("*").over(shard) / 2

    def rounded(blocks: Column) -> Column:
        return F.floor(F.col("wanted") * F.greatest(blocks, F.lit(0)) / F.greatest(wanted, F.lit(1)) + 0.5)

    bounds = (shares.withColumn("all_blocks", F.round(wanted / BLOCK_WORDS).cast("bigint"))
              .withColumn("certain", rounded(F.col("all_blocks") - half)).withColumn("possible", rounded(F.col("all_blocks") + half))
              .withColumn("contested", F.col("all_blocks") - F.sum("certain").over(shard)).withColumn("sources", F.count("*").over(shard)))
    # The last certain block of each source comes first and stands for all before it.
    block = bounds.withColumn("block", F.explode(F.sequence("certain", "possible")))
    quotient = F.when(F.col("block") > F.col("certain"), F.col("wanted") / (2 * F.col("block") - 1))
    ranked = block.withColumn("rank", F.row_number().over(shard.orderBy(quotient.desc_nulls_first(), "place")))
    return ranked.filter(F.col("rank") <= F.col("sources") + F.col("contested")).groupBy("place", "shard").agg(F.max("block").alias("blocks"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                seed: int = 0, whole_documents: bool = False) -> DataFrame:
    """Per document ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words the mix takes of the document, repeats included,
    and is at most twice its size.  With ``whole_documents``, the document in
    which a source's last block ends is taken whole or left out, whichever is
    nearer.  A NULL or empty text has no words and gives none.  NULL is a source
    of its own.  Repeated rows count as documents of their own; equal input and
    ``seed`` give an equal mix.
    """
    spark = documents.sparkSession
    folder = new_output_dir(spark, "word-counts")
    documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(folder)
    sizes = spark.read.parquet(folder)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # A small source stays in few shards, where it is large enough to win blocks.
    spread = F.ceil(F.col("documents") / DOCUMENTS_PER_SHARD)
    targets = source_targets(sources, weights, total_share).select(
        F.col("source").alias("of"), "place", "source_size", "target", spread.alias("spread"), F.max(spread).over(Window.partitionBy()).alias("shards"))
    shard = F.pmod(F.col("place") + F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "spread"), "shards")
    dealt = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("shard", shard)
    wanted = F.sum("size") * F.first("target") / F.greatest(F.first("source_size"), F.lit(1))
    quotas = block_quotas(dealt.groupBy("place", "shard").agg(wanted.alias("wanted")))
    lane = Window.partitionBy("place", "shard")
    shuffled = lane.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("blocks") * BLOCK_WORDS - F.coalesce(F.sum("size").over(shuffled), F.lit(0))
    won = (dealt.join(quotas, ["place", "shard"]).withColumn("reached", reached).withColumn("lane_size", F.sum("size").over(lane)))

    def words(time: int) -> Column:
        some = F.greatest(F.lit(0), F.least(F.col("size"), F.col("reached") - time * F.col("lane_size")))
        return F.when(2 * some > F.col("size"), F.col("size")).otherwise(0) if whole_documents else some

    taken = sum(map(words, range(MOST_REPEATS)), F.lit(0))
    return won.select("doc_id", "source", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mixed_documents(documents: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents, each as often as a mix of whole documents takes it.

    Rows are matched by ``key``, which must be unique and never NULL;
    ``with_row_keys`` adds such a column.  Texts without words are never taken.
    """
    times = (F.col("taken") / F.col("size")).cast("int")
    copies = mix.filter(F.col("taken") > 0).select(key, F.explode(F.array_repeat(F.lit(0), times))).select(key)
    return documents.join(copies, key).select(documents.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("source")
