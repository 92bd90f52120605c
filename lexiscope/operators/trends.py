"""Daily and per-user counts of all and flagged posts, and the rankings built on them.

Inputs are posts with a boolean ``flagged`` column (see
:func:`lexiscope.operators.matching.flag_posts`).  Every count first
aggregates by the raw date string (few thousand distinct values however
large the input, with map-side partial aggregation), and only then parses
dates and regroups the small result by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.functions.dates import parse_day, parse_day_sql
from lexiscope.functions.posts import digits_number, resolve_user
from lexiscope.operators.posts import RANGE_END, RANGE_START, held, in_range


def _flag_count(col: str = "flagged") -> Column:
    return F.count_if(F.col(col))


def raw_date_counts(posts: DataFrame) -> DataFrame:
    """``(date, overall, flagged)`` per raw date string, NULL dates dropped."""
    return (
        posts.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("overall"), _flag_count().alias("flagged"))
    )


def day_counts(posts: DataFrame) -> DataFrame:
    """``(day, overall, flagged)`` per parsed day; unparseable dates dropped."""
    return (
        raw_date_counts(posts)
        .withColumn("day", parse_day("date"))
        .groupBy("day")
        .agg(F.sum("overall").alias("overall"), F.sum("flagged").alias("flagged"))
        .filter(held(F.col("day").isNotNull(), "overall"))
    )


DAILY_OVERALL_COUNTS_SQL = """
-- All posts per raw date string, NULL dates left out.
SELECT date, COUNT(*) AS count FROM posts WHERE date IS NOT NULL GROUP BY date
"""


def daily_overall_counts(posts: DataFrame) -> DataFrame:
    """All posts per raw date string: the stored overall daily trend table."""
    return posts.filter(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("count"))


def daily_flagged_counts(posts: DataFrame) -> DataFrame:
    """Flagged posts per raw date string: the stored daily trend table."""
    return daily_overall_counts(posts.filter("flagged"))


DAILY_COUNTS_CUBE_SQL = """
-- Posts per raw date string plus one grand-total row with a NULL date.
SELECT date, FALSE AS is_total, COUNT(*) AS count FROM posts WHERE date IS NOT NULL GROUP BY date
UNION ALL
SELECT NULL AS date, TRUE AS is_total, COUNT(*) AS count FROM posts WHERE date IS NOT NULL
"""


def daily_counts_cube(posts: DataFrame) -> DataFrame:
    """Counts per raw date plus the grand total, as a one-column cube."""
    return (
        posts.filter(F.col("date").isNotNull())
        .cube("date")
        .agg(F.count(F.lit(1)).alias("count"), F.grouping("date").alias("_g"))
        .select("date", (F.col("_g") == 1).alias("is_total"), "count")
    )


USER_DAILY_COUNTS_SQL = """
-- Posts per resolved user (username, else userid) and raw date string.
SELECT COALESCE(username, CAST(userid AS VARCHAR)) AS username, date, COUNT(*) AS count
FROM posts
WHERE COALESCE(username, CAST(userid AS VARCHAR)) IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
"""


def user_daily_counts(posts: DataFrame) -> DataFrame:
    """Posts per resolved user (username, else userid) and raw date string."""
    return (
        posts.withColumn("username", resolve_user())
        .filter(F.col("username").isNotNull() & F.col("date").isNotNull())
        .groupBy("username", "date")
        .agg(F.count(F.lit(1)).alias("count"))
    )


USER_TOTALS_SQL = f"""
-- Each user's posts on parsed days from {RANGE_START} to {RANGE_END}.
SELECT username, SUM(count) AS count
FROM ({USER_DAILY_COUNTS_SQL}) AS user_days
WHERE {parse_day_sql("date")} BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}'
GROUP BY username
"""

TOP_USERS_SQL = f"""
-- The 50 users with the largest totals, ties by username.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, username) AS INTEGER) AS rank, username, count
FROM ({USER_TOTALS_SQL}) AS totals
ORDER BY count DESC, username
LIMIT 50
"""


def daily_trend(posts: DataFrame, start: dt.date = RANGE_START, end: dt.date = RANGE_END) -> DataFrame:
    """``(date, overallcount, hatecount)`` per day in the range that has posts."""
    return (
        day_counts(posts)
        .filter(held(in_range("day", start, end), "overall"))
        .select(F.col("day").alias("date"), F.col("overall").alias("overallcount"),
                F.col("flagged").alias("hatecount"))
    )


def rolling_weekly_trend(posts: DataFrame, start: dt.date = RANGE_START,
                         end: dt.date = RANGE_END, days: int = 7) -> DataFrame:
    """Counts over the ``days`` days ending at each day in the range that has posts.

    Each day's counts are spread to the ``days`` windows containing it and
    regrouped: a distributed sliding sum, no single-partition window.
    """
    daily = day_counts(posts)
    spread = (
        daily.select("day", "overall", "flagged",
                     F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("off"))
        .withColumn("end_day", F.date_add("day", F.col("off")))
        .groupBy("end_day")
        .agg(F.sum("overall").alias("overall_7d"), F.sum("flagged").alias("flagged_7d"))
    )
    present = daily.filter(held(in_range("day", start, end), "overall")).select(F.col("day").alias("end_day"))
    return (
        spread.join(present, "end_day")
        .select(F.col("end_day").alias("date"), "overall_7d", "flagged_7d")
    )


def daily_flagged_reach(posts: DataFrame, start: dt.date = RANGE_START,
                        end: dt.date = RANGE_END) -> DataFrame:
    """Flagged posts per day in the range and the retweets they drew.

    A retweet count that is no whole number, or too large for one, adds nothing.
    """
    number = digits_number("retweet_count").cast("decimal(38,0)")
    by_raw = (
        posts.filter("flagged")
        .filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("flagged"), F.sum(number).alias("retweets"),
             F.count(number).alias("counted_rows"))
    )
    return (
        by_raw.withColumn("day", parse_day("date"))
        .filter(held(in_range("day", start, end), "flagged"))
        .groupBy(F.col("day").alias("date"))
        .agg(F.sum("flagged").alias("flagged"),
             F.coalesce(F.sum("retweets"), F.lit(0)).try_cast("bigint").alias("retweets"),
             F.sum("counted_rows").alias("counted_rows"))
    )


def latest_day(daily: DataFrame) -> Column:
    """Scalar subquery: the latest day of a day-count table."""
    return daily.select(F.max("day")).scalar()


def flagged_last_week(posts: DataFrame, days: int = 7) -> DataFrame:
    """One row: the latest day ``as_of`` and posts and flagged posts in the week ending there."""
    daily = day_counts(posts)
    as_of = latest_day(daily)
    week = daily.filter(held((F.col("day") <= as_of) & (F.col("day") >= F.date_sub(as_of, days - 1)), "overall"))
    return week.agg(
        F.coalesce(F.sum("overall"), F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce(F.sum("flagged"), F.lit(0)).cast("bigint").alias("flagged"),
    ).select(as_of.alias("as_of"), "posts", "flagged")


def trend_last_months(posts: DataFrame) -> DataFrame:
    """Daily counts for the windows '1m', '6m' and 'all' ending at the latest day."""
    daily = day_counts(posts)
    as_of = latest_day(daily)
    windows = F.array(
        F.struct(F.lit("1m").alias("w"), F.add_months(as_of, -1).alias("from_day")),
        F.struct(F.lit("6m").alias("w"), F.add_months(as_of, -6).alias("from_day")),
        F.struct(F.lit("all").alias("w"), F.lit(None).cast("date").alias("from_day")),
    )
    return (
        daily.select("day", "overall", "flagged", F.explode(windows).alias("win"))
        .filter(F.col("win.from_day").isNull() | (F.col("day") >= F.col("win.from_day")))
        .select(F.col("win.w").alias("window"), F.col("day").alias("date"),
                F.col("overall").alias("overallcount"), F.col("flagged").alias("hatecount"))
    )


def daily_counts_last_file_wins(posts: DataFrame) -> DataFrame:
    """Daily tables as a file-by-file job leaves them: the last file with a date wins.

    Per (file, raw date) counts are computed in one pass over all files; the
    value of the greatest file_name is kept per (series, date); a NULL file
    name sorts first, as in an ascending file order.
    """
    file_order = F.struct(F.col("file_name").isNotNull(), F.col("file_name"))
    per_file = (
        posts.filter(F.col("date").isNotNull())
        .groupBy("file_name", "date")
        .agg(F.count(F.lit(1)).alias("overall"), _flag_count().alias("flagged"))
    )
    series = F.explode(F.array(
        F.struct(F.lit("overalldailytrend").alias("series"), F.col("overall").alias("count")),
        F.struct(F.lit("dailytrend").alias("series"), F.col("flagged").alias("count")),
    ))
    return (
        per_file.select("file_name", "date", series.alias("s"))
        .filter(F.col("s.count") > 0)
        .groupBy(F.col("s.series").alias("series"), "date")
        .agg(F.max_by(F.struct(F.col("s.count").alias("count"), F.col("file_name")), file_order).alias("v"))
        .select("series", "date", "v.count", "v.file_name")
    )


def dated_user_totals(user_days: DataFrame, start: dt.date = RANGE_START,
                      end: dt.date = RANGE_END, out: str = "count") -> DataFrame:
    """Sum ``(username, date, count)`` rows per user over parsed days in the range."""
    return (
        user_days.withColumn("day", parse_day("date"))
        .filter(held(in_range("day", start, end), "count"))
        .groupBy("username")
        .agg(F.sum("count").alias(out))
    )


def top_n(df: DataFrame, value: str, n: int = 50, key: str = "username") -> DataFrame:
    """The ``n`` rows with the largest ``value``, ranked 1..n, ties by ``key`` ascending.

    Spark keeps a top-n per partition and merges them, so the ranking window
    only sees ``n`` rows per partition.
    """
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, value)


def user_flag_rate(posts: DataFrame) -> DataFrame:
    """Posts, flagged posts and flagged share per resolved user."""
    return (
        posts.withColumn("username", resolve_user())
        .filter(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("posts"), _flag_count().alias("flagged"))
        .withColumn("rate", F.col("flagged") / F.col("posts"))
    )


def user_weekly_flag_rate(posts: DataFrame) -> DataFrame:
    """Posts, flagged posts and flagged share per resolved user and ISO week.

    ``week`` is the Monday that starts the ISO week of the post's parsed day;
    posts without a user or a parsable day are left out.  Counts are first
    combined per user and raw date string (map-side), so a user holding a
    large share of all posts adds one small row per date, not one per post.
    """
    per_date = (
        posts.withColumn("username", resolve_user())
        .filter(F.col("username").isNotNull() & F.col("date").isNotNull())
        .groupBy("username", "date")
        .agg(F.count(F.lit(1)).alias("posts"), _flag_count().alias("flagged"))
    )
    return (
        per_date.withColumn("day", parse_day("date"))
        .filter(held(F.col("day").isNotNull(), "posts"))
        .groupBy("username", F.date_trunc("week", F.col("day")).cast("date").alias("week"))
        .agg(F.sum("posts").alias("posts"), F.sum("flagged").alias("flagged"))
        .withColumn("rate", F.col("flagged") / F.col("posts"))
    )
