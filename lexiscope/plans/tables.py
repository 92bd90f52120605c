"""Loading the input tables of a job from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.operators.lexicon import lexicon_terms, parse_annotated

POSTS_COLUMNS = ["id", "userid", "username", "text", "hashtags", "date", "retweet_count", "label", "file_name"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled posts with every column as a string, in file column order."""
    df = table(spark, tables_dir, "posts")
    return df.select(*[F.col(c).cast("string").alias(c) for c in POSTS_COLUMNS])


def core_lexicon(spark: SparkSession, tables_dir: str, with_tag: bool = False) -> DataFrame:
    """The core word list as ``(position, term[, tag])``, stripped and non-empty."""
    return lexicon_terms(table(spark, tables_dir, "lexicon_lines"), "core", with_tag=with_tag)


def tagged_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terms of both word lists that have a tag, as ``(position, term)``, core first."""
    lines = table(spark, tables_dir, "lexicon_lines").filter("tag is not null")
    core, annex = lexicon_terms(lines, "core"), lexicon_terms(lines, "annex")
    # No word list has this many lines.
    return core.unionByName(annex.withColumn("position", F.col("position") + (1 << 40)))


def abusive_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The abusive words of the annotated list as ``(position, term)``."""
    good, _ = parse_annotated(table(spark, tables_dir, "annotated_terms"))
    return good.filter("abusive").select("position", "term")
