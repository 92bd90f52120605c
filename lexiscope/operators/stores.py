"""Stored count tables: current state of append-only stores, merges and dashboard reports.

The stores are append-only logs of runs; the current value of a key is the
row with the latest ``written_at`` (then the highest ``run_id``).  Choosing it
is one partial aggregation per key with ``max_by``, so the shuffle moves one
row per key and task, whatever the number of runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.functions.dates import parse_day, parse_day_sql
from lexiscope.operators.posts import RANGE_END, RANGE_START, in_range
from lexiscope.operators.trends import top_n


def current_rows(store: DataFrame, keys: list[str]) -> DataFrame:
    """Current state of an append-only store: the latest write of each key."""
    latest = F.max_by(
        F.struct("count", "run_id", "written_at"),
        F.struct("written_at", "run_id", "count"),
    )
    return store.groupBy(*keys).agg(latest.alias("v")).select(*keys, "v.count", "v.run_id", "v.written_at")


CURRENT_TREND_STORE_SQL = """
-- The latest write of each (series, date): latest written_at, then highest run_id.
SELECT series, date, count, run_id, written_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY series, date
                               ORDER BY written_at DESC, run_id DESC, count DESC) AS rn
  FROM trend_store)
WHERE rn = 1
"""


def current_trend_store(trend_store: DataFrame) -> DataFrame:
    return current_rows(trend_store, ["series", "date"])


def upsert_counts(old_current: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Merge new counts into a current snapshot: new values replace old ones per key.

    ``old_current`` has ``keys, count, run_id``; ``new`` has ``keys, count``.
    ``from_run`` is the old run id for kept old values, NULL for new values.
    A full outer join on the key; both sides are one row per key.
    """
    o = old_current.select(*keys, F.col("count").alias("old_count"), F.col("run_id").alias("old_run"))
    n = new.select(*keys, F.col("count").alias("new_count"))
    merged = o.join(n, keys, "full_outer")
    has_new = F.col("new_count").isNotNull()
    return merged.select(
        *keys,
        F.when(has_new, F.col("new_count")).otherwise(F.col("old_count")).alias("count"),
        F.when(has_new, F.lit(None).cast("bigint")).otherwise(F.col("old_run")).alias("from_run"),
    )


def daily_trend_report(trend_store: DataFrame, start: dt.date = RANGE_START,
                       end: dt.date = RANGE_END) -> DataFrame:
    """The dashboard's daily trend from the stored tables, ascending by date."""
    cur = (
        current_trend_store(trend_store)
        .withColumn("day", parse_day("date"))
        .filter(in_range("day", start, end))
    )
    return _per_day(cur, "day").select(F.col("day").alias("date"), "overallcount", "hatecount").orderBy("date")


def _per_day(counts: DataFrame, *keys: str) -> DataFrame:
    """``overallcount`` and ``hatecount`` of each key that has an overall count."""
    return counts.groupBy(*keys).agg(
        F.sum(F.when(F.col("series") == "overalldailytrend", F.col("count"))).cast("bigint").alias("overallcount"),
        F.coalesce(F.sum(F.when(F.col("series") == "dailytrend", F.col("count"))), F.lit(0)).cast("bigint").alias("hatecount"),
    ).filter(F.col("overallcount").isNotNull())


def trend_history(trend_store: DataFrame) -> DataFrame:
    """The daily trend as it stood after each run: ``run_id, as_of, date, overallcount, hatecount``.

    A run's chart holds what had been written up to its latest row, by any run.
    The runs' times are numbered, and each stored count is in force from the first
    time that knows it until the next count of its key, so no chart is computed
    from the start.
    """
    runs = trend_store.groupBy("run_id").agg(F.max("written_at").alias("as_of"))
    # One row per run and per distinct time of writing, of which a run has few.
    times = (trend_store.select("written_at").distinct().join(runs.select(F.col("as_of").alias("written_at"), F.lit(1).alias("ends")).distinct(), "written_at", "left")
             .select("written_at", F.coalesce(F.count("ends").over(Window.orderBy("written_at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("step")))
    last = F.max_by("count", F.struct("written_at", "run_id", "count"))
    key = Window.partitionBy("series", "date").orderBy("step")
    known = (trend_store.join(times, "written_at").groupBy("series", "date", "step").agg(last.alias("count"))
             .withColumn("until", F.lead("step").over(key)).withColumn("day", parse_day("date")).filter("day is not null"))
    ends = runs.join(times, runs["as_of"] == times["written_at"]).select("run_id", "as_of", "step")
    steps = ends.select(F.max("step").alias("last_step"))
    in_force = known.join(F.broadcast(steps)).select(
        "series", "day", "count", F.explode(F.sequence("step", F.coalesce(F.col("until") - 1, "last_step"))).alias("step"))
    charts = _per_day(in_force, "step", "day")
    return ends.join(charts, "step").select("run_id", "as_of", F.col("day").alias("date"), "overallcount", "hatecount")


def top_users_report(user_day_store: DataFrame, n: int = 50, start: dt.date = RANGE_START,
                     end: dt.date = RANGE_END) -> DataFrame:
    """The dashboard's top users from the stored user-day table, ordered by rank."""
    cur = (
        current_rows(user_day_store, ["username", "date"])
        .withColumn("day", parse_day("date"))
        .filter(in_range("day", start, end))
    )
    totals = cur.groupBy("username").agg(F.sum("count").alias("total"))
    return top_n(totals, "total", n).orderBy("rank")


def dashboard_charts(trend_store: DataFrame, user_day_store: DataFrame) -> DataFrame:
    """Every point of the dashboard as ``chart, x, y``: 'overall' and 'toxic' posts per day, and top 'users'."""
    points = F.explode(F.array(F.struct(F.lit("overall").alias("chart"), F.col("overallcount").alias("y")),
                               F.struct(F.lit("toxic").alias("chart"), F.col("hatecount").alias("y"))))
    daily = daily_trend_report(trend_store).select(F.date_format("date", "yyyy-MM-dd").alias("x"), points.alias("p"))
    users = top_users_report(user_day_store).select(F.lit("users").alias("chart"), F.col("username").alias("x"), F.col("total").alias("y"))
    return daily.select("p.chart", "x", "p.y").unionByName(users)


DAILY_TREND_REPORT_SQL = f"""
-- Current daily counts parsed to days in the range; overall beside flagged per day.
WITH dated AS (
  SELECT series, count, {parse_day_sql("date")} AS day
  FROM ({CURRENT_TREND_STORE_SQL}) AS cur
)
SELECT day AS date,
       CAST(SUM(count) FILTER (WHERE series = 'overalldailytrend') AS BIGINT) AS overallcount,
       CAST(COALESCE(SUM(count) FILTER (WHERE series = 'dailytrend'), 0) AS BIGINT) AS hatecount
FROM dated
WHERE day BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}'
GROUP BY day
HAVING SUM(count) FILTER (WHERE series = 'overalldailytrend') IS NOT NULL
ORDER BY date
"""

TREND_HISTORY_SQL = f"""
-- For each run, the current value of every key among the rows written up to the run's latest one.
WITH runs AS (SELECT run_id, MAX(written_at) AS as_of FROM trend_store GROUP BY run_id),
known AS (
  SELECT runs.run_id, as_of, series, date, count,
         ROW_NUMBER() OVER (PARTITION BY runs.run_id, series, date
                            ORDER BY t.written_at DESC, t.run_id DESC, count DESC) AS rn
  FROM runs JOIN trend_store AS t ON t.written_at <= as_of
), dated AS (SELECT run_id, as_of, series, count, {parse_day_sql("date")} AS day FROM known WHERE rn = 1)
SELECT run_id, as_of, day AS date,
       CAST(SUM(count) FILTER (WHERE series = 'overalldailytrend') AS BIGINT) AS overallcount,
       CAST(COALESCE(SUM(count) FILTER (WHERE series = 'dailytrend'), 0) AS BIGINT) AS hatecount
FROM dated
WHERE day IS NOT NULL
GROUP BY run_id, as_of, day
HAVING SUM(count) FILTER (WHERE series = 'overalldailytrend') IS NOT NULL
"""

TOP_USERS_REPORT_SQL = f"""
-- Current user-day counts on days in the range, summed per user; the 50 largest.
WITH cur AS (
  SELECT username, date, count FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY username, date
                                 ORDER BY written_at DESC, run_id DESC, count DESC) AS rn
    FROM user_day_store)
  WHERE rn = 1
), totals AS (
  SELECT username, SUM(count) AS total
  FROM cur
  WHERE {parse_day_sql("date")} BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}'
  GROUP BY username
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC, username) AS INTEGER) AS rank, username, total
FROM totals
ORDER BY total DESC, username
LIMIT 50
"""
