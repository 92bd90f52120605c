"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns what the next one
reads.  ``run`` stores every stage as Parquet in the session's shared folder.
Every row is a document of its own, also where its id repeats or is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.encoding import tokenizer_path
from lexiscope.llm.mixing import mix_sources, mixed_documents
from lexiscope.llm.near_duplicates import near_duplicate_components
from lexiscope.llm.packing import pack_documents
from lexiscope.llm.quality import ACCEPTED_SCORE, fit_quality, score_quality, training_rows
from lexiscope.llm.repeated_passages import without_repeats
from lexiscope.llm.row_keys import with_row_keys
from lexiscope.session import new_output_dir

WORDS_PER_SHINGLE = 5


def by_row(rows: DataFrame) -> DataFrame:
    """The rows with their unique key in place of the id."""
    return rows.withColumn("doc_id", F.col("row_key"))


def accept_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents the quality classifier rejects; without a usable label there is none, and all stay."""
    model = fit_quality(training_rows(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")), docs)
    if model is None:
        return docs
    rows = with_row_keys(docs)
    rejected = score_quality(by_row(rows), model).filter(F.col("score") < ACCEPTED_SCORE)
    return rows.join(rejected.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id."""
    rows = with_row_keys(docs)
    dropped = near_duplicate_components(by_row(rows), WORDS_PER_SHINGLE).filter(F.col("doc_id") != F.col("component_id"))
    return rows.join(dropped.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document already has; documents with nothing left go, NULL and empty texts stay."""
    return without_repeats(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and leaves out whole documents until the sources stand in their target weights; NULL, empty and blank texts go."""
    rows = with_row_keys(docs)
    mix = mix_sources(by_row(rows), whole_documents=True).withColumnRenamed("doc_id", "row_key")
    return mixed_documents(rows, mix, "row_key").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the tokens of all documents into sequences of 2,048; a NULL or empty text is its end id alone."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", accept_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed pieces."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
