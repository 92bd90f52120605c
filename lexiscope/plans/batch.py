"""The batch moderation job: match posts, store flagged posts and the count tables.

The expensive step, matching the lexicon against every text, runs once: the
flagged rows are written first and every later table that needs them reads
the stored rows back, which also cuts the lineage before the aggregations.
The count tables over all posts read only the columns they group by, so the
scan prunes the text column away.

Every run writes into a folder of its own and leaves those of earlier runs
alone.  The stored-count reports take the latest run's value of each key, so a
rerun on the same input changes no report.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.functions.posts import resolve_user
from lexiscope.operators import matching as M
from lexiscope.operators import stores as S
from lexiscope.operators import trends as T
from lexiscope.operators.lexicon import lexicon_terms
from lexiscope.sources import files

FLAGGED_COLUMNS = ["id", "userid", "username", "hashtags", "date", "retweet_count", "label",
                   "inputtext", "match"]
COUNT_STORES = {"trend_store": "series string, date string, count bigint", "user_day_store": "username string, date string, count bigint"}


def flagged_table(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Rows with at least one lexicon match, text renamed ``inputtext``, with the match array."""
    matched = M.only_matched(posts, lexicon)
    return matched.withColumnRenamed("text", "inputtext").select(*FLAGGED_COLUMNS)


def moderate(spark: SparkSession, posts: DataFrame, lexicon: DataFrame, store: str) -> DataFrame:
    """Run the batch job as a new run in folder ``store`` and return the flagged posts it stored.

    Tables of a run, under ``run_id=<milliseconds>``: ``flagged``, ``dailytrend``
    (flagged posts per raw date), ``overalldailytrend`` (all posts per raw date)
    and ``topuser`` (all posts per resolved user and raw date).
    """
    run = f"{store}/run_id={time.time_ns() // 1_000_000}"
    flagged_table(posts, lexicon).write.parquet(f"{run}/flagged")
    flagged = spark.read.parquet(f"{run}/flagged")
    T.daily_overall_counts(flagged).write.parquet(f"{run}/dailytrend")
    T.daily_overall_counts(posts).write.parquet(f"{run}/overalldailytrend")
    T.user_daily_counts(posts).write.parquet(f"{run}/topuser")
    return flagged


def moderate_files(spark: SparkSession, posts_path: str, word_list_path: str, store: str) -> DataFrame:
    """The batch job from a tab-separated post file and a text file with one term per line."""
    lines = files.read_word_lists(spark, word_list_path).withColumn("lexicon", F.lit("core"))
    return moderate(spark, files.read_posts_tsv(spark, posts_path), lexicon_terms(lines, "core"), store)


def stored_counts(spark: SparkSession, store: str, table: str) -> DataFrame:
    """One count table of all runs in ``store``, with each row's ``run_id`` and ``written_at``."""
    rows = spark.read.option("basePath", store).parquet(f"{store}/run_id=*/{table}")
    run_id = F.col("run_id").cast("bigint")
    return rows.withColumn("run_id", run_id).withColumn("written_at", F.timestamp_millis(run_id))


def stored_trend(spark: SparkSession, store: str) -> DataFrame:
    """Both daily count tables of all runs, told apart by ``series``, as the daily trend report reads them."""
    daily, overall = (stored_counts(spark, store, series).withColumn("series", F.lit(series))
                      for series in ("dailytrend", "overalldailytrend"))
    return daily.unionByName(overall)


def _next_run(spark: SparkSession, store: str) -> int:
    """The time in milliseconds, or just after the latest stored run if a clock was ahead when it was written."""
    latest = [time.time_ns() // 1_000_000]
    for table, columns in COUNT_STORES.items():
        spark.createDataFrame([], f"{columns}, run_id bigint, written_at timestamp").write.mode("ignore").parquet(f"{store}/{table}")
        last = spark.read.parquet(f"{store}/{table}").agg(F.max(F.greatest("run_id", F.unix_millis("written_at"))).alias("run")).first()
        latest.append((last.run or 0) + 1)
    return max(latest)


def refresh_dashboard(spark: SparkSession, crawl_root: str, word_list_path: str, store: str,
                      same_columns: bool = False) -> DataFrame:
    """From crawl files and a word list to the points of the dashboard's charts.

    Adds a run to the tables in ``store``: the flagged posts to ``flagged``, daily
    counts to ``trend_store`` and user-day counts to ``user_day_store``, each row
    with its ``run_id`` and ``written_at``.  The charts are read from these tables,
    where the latest run of a key counts, so a repeated run moves no point.
    ``same_columns`` is as in :func:`lexiscope.sources.files.read_crawl_files`.
    Returns ``chart, x, y``.
    """
    lines = files.read_word_lists(spark, word_list_path).withColumn("lexicon", F.lit("core"))
    posts, run_id = files.read_crawl_files(spark, crawl_root, same_columns=same_columns), _next_run(spark, store)

    def add(rows: DataFrame, table: str) -> None:
        (rows.withColumn("run_id", F.lit(run_id)).withColumn("written_at", F.timestamp_millis("run_id"))
         .write.mode("append").parquet(f"{store}/{table}"))

    add(flagged_table(posts, lexicon_terms(lines, "core")), "flagged")
    flagged = spark.read.parquet(f"{store}/flagged").filter(F.col("run_id") == run_id)
    add(T.daily_overall_counts(flagged).withColumn("series", F.lit("dailytrend"))
        .unionByName(T.daily_overall_counts(posts).withColumn("series", F.lit("overalldailytrend"))), "trend_store")
    add(T.user_daily_counts(posts), "user_day_store")
    return S.dashboard_charts(spark.read.parquet(f"{store}/trend_store"), spark.read.parquet(f"{store}/user_day_store"))


def run_counts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row of the batch run's sizes, from one pass over the posts.

    The table sizes are distinct counts of their keys, so no count table is
    materialised; Spark plans the distinct counts as one expanded
    aggregation over the narrow key columns.
    """
    flagged = M.flag_posts(posts, lexicon)
    user = resolve_user()
    has_date = F.col("date").isNotNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count("text").alias("text_rows"),
        F.count_if("flagged").alias("flagged_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct(F.when(F.col("flagged"), F.col("date"))).alias("dailytrend_rows"),
        F.count_distinct("date").alias("overall_rows"),
        F.count_distinct(F.when(has_date & user.isNotNull(),
                                F.struct(user.alias("u"), F.col("date").alias("d")))).alias("topuser_rows"),
    )
