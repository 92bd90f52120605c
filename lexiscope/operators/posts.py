"""Post cleaning: date parsing, ranges, de-duplication, validation and merging sources.

All operators take and return DataFrames.  Raw values are parsed once per
distinct value where a job aggregates anyway (dates repeat heavily), and
per row otherwise; every expression is a built-in Spark function.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.functions.dates import archive_day, parse_day, parse_day_sql
from lexiscope.functions.posts import POST_COLUMNS, digits_number, label_class
from lexiscope.functions.text import null_if_blank, strip_ws

# The dashboard's date range, both ends included.
RANGE_START = dt.date(2016, 6, 1)
RANGE_END = dt.date(2017, 6, 1)
# Distinct raw dates that are sent to every task, at most: a few megabytes.
MOST_DATE_SPELLINGS = 50_000

ALL_POST_COLUMNS = POST_COLUMNS + ["file_name"]


def in_range(day_col: str = "day", start: dt.date = RANGE_START, end: dt.date = RANGE_END):
    """Predicate: the day lies from ``start`` to ``end`` inclusive."""
    return F.col(day_col).between(F.lit(start), F.lit(end))


def held(cond: Column, count_col: str) -> Column:
    """``cond`` guarded by an aggregated count, so the filter stays above its aggregation.

    A filter on a day parsed from the grouping key would otherwise be pushed
    below the aggregation and parse the date of every input row instead of
    every distinct raw date.  Aggregated counts are at least 1, so the guard
    never changes which rows pass.
    """
    return F.when(F.col(count_col) > 0, cond)


def parse_post_dates(posts: DataFrame) -> DataFrame:
    """One row per distinct raw date (NULL included): ``raw_date, day, n_posts``.

    Counting comes first, so the parser runs once per distinct spelling.
    """
    return (
        posts.groupBy(F.col("date").alias("raw_date"))
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .select("raw_date", parse_day("raw_date").alias("day"), "n_posts")
    )


def with_day(posts: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``day``, the parsed calendar day of the raw date (NULL when unparseable)."""
    return posts.withColumn("day", parse_day(date_col))


def posts_in_date_range(posts: DataFrame, start: dt.date = RANGE_START,
                        end: dt.date = RANGE_END) -> DataFrame:
    """Rows whose parsed day lies in the range, with ``day`` added; no post is shuffled.

    Each distinct raw date is parsed once and sent to the posts.  Were there more
    than MOST_DATE_SPELLINGS of them, each post's date would be parsed instead.
    """
    days = parse_post_dates(posts).filter(held(in_range("day", start, end), "n_posts")).select(F.col("raw_date").alias("date"), "day")
    found = days.limit(MOST_DATE_SPELLINGS + 1).collect()
    if len(found) > MOST_DATE_SPELLINGS:
        return with_day(posts).filter(in_range("day", start, end))
    known = posts.sparkSession.createDataFrame(found, days.schema)
    return posts.join(F.broadcast(known), "date").select(*posts.columns, "day")


PARSE_POST_DATES_SQL = f"""
-- One row per distinct raw date (NULL included) with its parsed day and posts.
SELECT raw_date, {parse_day_sql("raw_date")} AS day, n_posts
FROM (SELECT date AS raw_date, COUNT(*) AS n_posts FROM posts GROUP BY date) AS dates
"""

POSTS_IN_DATE_RANGE_SQL = f"""
-- Posts whose parsed day lies from {RANGE_START} to {RANGE_END}, with the day added.
SELECT * FROM (SELECT *, {parse_day_sql("date")} AS day FROM posts) AS dated
WHERE day BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}'
"""


POSTS_DEDUP_SQL = """
-- One row per id: greatest file_name, then the smallest other columns, NULL first.
SELECT id, userid, username, text, hashtags, date, retweet_count, label, file_name FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY id
    ORDER BY file_name DESC, userid ASC NULLS FIRST, username ASC NULLS FIRST,
             text ASC NULLS FIRST, hashtags ASC NULLS FIRST, date ASC NULLS FIRST,
             retweet_count ASC NULLS FIRST, label ASC NULLS FIRST) AS rn
  FROM posts)
WHERE rn = 1
"""


def posts_dedup(posts: DataFrame, *also: str) -> DataFrame:
    """One row per id: the copy from the greatest file_name, ties by the other columns.

    With columns in ``also``, one row per id and value of these.

    One shuffle on ``id``; exact copies tie on every column and give the same row.
    """
    order = [F.col("file_name").desc()] + [F.col(c).asc_nulls_first() for c in POST_COLUMNS[1:]]
    w = Window.partitionBy("id", *also).orderBy(*order)
    return (
        posts.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(*ALL_POST_COLUMNS)
    )


def post_problems(posts: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted names of the checks a crawled post fails."""
    rt = strip_ws("retweet_count")
    lb = strip_ws("label")
    checks = [
        ("bad_date", parse_day("date").isNull()),
        ("bad_label", F.col("label").isNotNull() & ~lb.isin("0", "1", "2")),
        ("bad_retweet_count", F.col("retweet_count").isNotNull() & ~rt.rlike("^[0-9]+$")),
        ("no_text", F.col("text").isNull() | (strip_ws("text") == "")),
        ("no_user", F.col("username").isNull() & F.col("userid").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return posts.withColumn("reasons", reasons)


def post_outcomes(posts: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``outcome``: 'quarantine' for posts failing any check, else 'clean'."""
    return post_problems(posts).withColumn(
        "outcome", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean")))


def quarantined(outcomes: DataFrame) -> DataFrame:
    """The posts set aside, as ``id, file_name, reasons``."""
    return outcomes.filter(F.col("outcome") == "quarantine").select("id", "file_name", "reasons")


LIMIT_POSTS_SQL = """
-- The first 50,000 posts by id, then by every other column, NULL first.
SELECT id, userid, username, text, hashtags, date, retweet_count, label, file_name
FROM posts
ORDER BY id ASC NULLS FIRST, userid ASC NULLS FIRST, username ASC NULLS FIRST,
         text ASC NULLS FIRST, hashtags ASC NULLS FIRST, date ASC NULLS FIRST,
         retweet_count ASC NULLS FIRST, label ASC NULLS FIRST, file_name ASC NULLS FIRST
LIMIT 50000
"""


def among_first(posts: DataFrame, n: int, step: int = 3) -> Column:
    """A condition on ``id`` that the first ``n`` rows meet, and few others.

    Rows are counted by the beginnings of their ids, ``step`` characters longer
    each time, within the beginning where the ``n``-th row lies.
    """
    start, left, length = None, n, step
    while True:
        rows = posts if start is None else posts.filter(F.col("id").startswith(start))
        counts = rows.groupBy(F.substring("id", 1, length).alias("start")).agg(F.count(F.lit(1)).alias("rows"))
        order = F.col("start").asc_nulls_first()
        reached = counts.withColumn("upto", F.sum("rows").over(Window.orderBy(order))).filter(F.col("upto") >= left)
        last = reached.orderBy(order).first()
        if last is None:
            return F.lit(True)
        if last.start is None:
            return F.col("id").isNull()
        if last.upto <= left + n or len(last.start) < length:
            return F.col("id").isNull() | (F.substring("id", 1, length) <= last.start)
        start, left, length = last.start, left - (last.upto - last.rows), length + step


def limit_posts(posts: DataFrame, n: int = 50_000) -> DataFrame:
    """The first ``n`` rows by id, then every other column, NULL first: a repeatable sample.

    Only rows whose id may be among the first are sorted.
    """
    order = [F.col(c).asc_nulls_first() for c in ALL_POST_COLUMNS]
    return posts.filter(among_first(posts, n)).orderBy(*order).limit(n)


def normalize_archive(archive: DataFrame) -> DataFrame:
    """Map archived tweets to the common post schema."""
    tags = F.col("hashtags")
    joined = F.when(F.size(tags) > 0, F.array_join(F.transform(tags, lambda t: F.concat(F.lit("#"), t)), " "))
    ann = F.col("annotation")
    label = (F.when(ann == "hateful", F.lit("hate"))
             .when(ann.isin("offensive", "neither"), ann))
    return archive.select(
        F.col("tweet_id").cast("string").alias("id"),
        F.col("author.id").cast("string").alias("userid"),
        F.col("author.screen_name").alias("username"),
        F.col("full_text").alias("text"),
        joined.alias("hashtags"),
        archive_day("created_at").alias("day"),
        F.col("retweet_count").cast("bigint").alias("retweet_count"),
        label.alias("label"),
    )


def clean_crawled(posts: DataFrame) -> DataFrame:
    """Crawled posts in the common schema, typed and trimmed."""
    return posts.select(
        F.col("id"),
        null_if_blank("userid").alias("userid"),
        null_if_blank("username").alias("username"),
        F.col("text"),
        F.col("hashtags"),
        parse_day("date").alias("day"),
        digits_number("retweet_count").alias("retweet_count"),
        label_class("label").alias("label"),
        F.col("file_name"),
    )


COMMON_COLUMNS = ["source", "id", "userid", "username", "text", "hashtags", "day",
                  "retweet_count", "label", "file_name"]


def ingest_all_sources(posts: DataFrame, archive: DataFrame) -> DataFrame:
    """Both sources in one common post table, tagged by ``source``; a narrow union."""
    crawled = clean_crawled(posts).withColumn("source", F.lit("posts"))
    archived = (normalize_archive(archive)
                .withColumn("file_name", F.lit(None).cast("string"))
                .withColumn("source", F.lit("archive")))
    return crawled.select(*COMMON_COLUMNS).unionByName(archived.select(*COMMON_COLUMNS))
