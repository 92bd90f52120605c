"""Daily counts kept current as crawl files arrive one by one.

The posts of all waiting files are compared in one pass, which appends their versions,
each beside the version it replaces.  Then the files are loaded one after the other, in
name order: each load appends the change its versions make to the daily counts.  Every
file is read once, nothing stored is rewritten, and files left over by a run that
stopped half-way are loaded by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscope.functions.dates import parse_day
from lexiscope.operators.matching import flag_posts
from lexiscope.operators.posts import posts_dedup

VERSIONS = "id string, day date, flagged boolean, old_day date, old_flagged boolean, file_name string"
CHANGES = "date date, overallcount bigint, hatecount bigint, file_name string"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, created empty if it is not there."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("file_name").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _new_versions(stored: DataFrame, posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per post and file, unless a later file's version is stored already.

    A version replaces that of the file before it, be this stored or among ``posts``.
    Ids rise with time, so their range lets the scan skip the loads of other times.
    """
    ids = posts.agg(F.min("id").alias("low"), F.max("id").alias("high")).first()
    fresh = flag_posts(posts_dedup(posts, "file_name"), lexicon).select("id", parse_day("date").alias("day"), "flagged", "file_name")
    before = (
        stored.filter(F.col("id").between(F.lit(ids.low), F.lit(ids.high))).join(posts.select("id"), "id", "left_semi")
        .groupBy("id").agg(F.max_by(F.struct("day", "flagged", "file_name"), "file_name").alias("last"))
    )
    kept = fresh.join(before, "id", "left").filter(F.col("last").isNull() | (F.col("last.file_name") < F.col("file_name")))
    previous = F.when(F.col("id").isNotNull(), F.lag(F.struct("day", "flagged", "file_name")).over(Window.partitionBy("id").orderBy("file_name")))
    return kept.withColumn("old", F.coalesce(previous, "last")).select(
        "id", "day", "flagged", F.col("old.day").alias("old_day"), F.col("old.flagged").alias("old_flagged"), "file_name")


def _count_changes(versions: DataFrame) -> DataFrame:
    """What new versions add to the counts of their days and take from those of the replaced ones."""
    added = F.struct(F.col("day").alias("date"), F.lit(1).alias("n"), F.col("flagged").cast("int").alias("hate"))
    taken = F.struct(F.col("old_day").alias("date"), F.lit(-1).alias("n"), (-F.col("old_flagged").cast("int")).alias("hate"))
    return (
        versions.select("file_name", F.explode(F.array(added, taken)).alias("c")).filter(F.col("c.date").isNotNull())
        .groupBy("c.date", "file_name").agg(F.sum("c.n").alias("overallcount"), F.sum("c.hate").alias("hatecount"))
    )


def load_files(posts: DataFrame, lexicon: DataFrame, store: str) -> None:
    """Add the crawl files of ``posts`` to the tables in ``store``, one load per ``file_name``; files loaded before change nothing.

    Of the versions of a post, the one from the greatest ``file_name`` counts.
    """
    spark = posts.sparkSession
    stored = _table(spark, f"{store}/versions", VERSIONS)
    waiting = posts.join(F.broadcast(stored.select("file_name").distinct()), "file_name", "left_anti")
    _new_versions(stored, waiting, lexicon).hint("rebalance", "file_name").write.mode("append").partitionBy("file_name").parquet(f"{store}/versions")
    versions, changes = _table(spark, f"{store}/versions", VERSIONS), _table(spark, f"{store}/changes", CHANGES)
    # A small list: one name per crawl file.
    for name, in versions.select("file_name").subtract(changes.select("file_name")).orderBy("file_name").collect():
        of_file = versions.filter(F.col("file_name").eqNullSafe(name))
        _count_changes(of_file).write.mode("append").partitionBy("file_name").parquet(f"{store}/changes")


def load_posts(posts: DataFrame, lexicon: DataFrame, file_name: str, store: str) -> None:
    """Add one crawl file's posts to the tables in ``store``, as :func:`load_files` does."""
    load_files(posts.withColumn("file_name", F.lit(file_name)), lexicon, store)


def loaded_trend(spark: SparkSession, store: str) -> DataFrame:
    """The current ``date, overallcount, hatecount`` after all loads so far."""
    return (
        _table(spark, f"{store}/changes", CHANGES).groupBy("date")
        .agg(F.sum("overallcount").alias("overallcount"), F.sum("hatecount").alias("hatecount"))
        .filter("overallcount > 0")
    )
