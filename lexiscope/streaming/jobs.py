"""Structured Streaming jobs over the post line stream.

Every job keeps its progress and operator state in a checkpoint folder, so a
stopped job restarts where it left off.  Outputs are written so that a
replayed micro-batch cannot double anything:

* appended rows go through Spark's file sink, which lists the files of every
  finished batch; each output is a query of its own;
* running counts are emitted in ``update`` mode as a log of per-batch
  folders; the current value of a key is the one from its latest batch
  (:func:`current_counts`), so the log is never rewritten, and rows a replay
  writes again change nothing.  Now and then a batch writes all current values:
  older folders are then read no more and may be deleted.

The jobs run with ``availableNow``: they take everything that has arrived,
in micro-batches, and stop; a scheduler runs them again for new files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lexiscope.functions.dates import parse_day, utc_day
from lexiscope.functions.posts import resolve_user
from lexiscope.operators import matching as M
from lexiscope.streaming.lines import parse_lines

# A line counts for days up to this many before the day it arrives.
MOST_LATE_DAYS = 30
# A warning lapses when its user has been quiet for so long.
QUIET_HOURS = 720
BATCHES_PER_SNAPSHOT = 50
BATCH_FOLDER = re.compile(r"/batch_id=(\d+)/")


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries; re-raise a failure."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def append_outputs(outputs: dict[str, DataFrame], out: str, checkpoint: str) -> list[StreamingQuery]:
    """Append each stream's rows to the table ``out/<name>``."""
    return [append_rows(rows, f"{out}/{name}", f"{checkpoint}/{name}", name) for name, rows in outputs.items()]


def update_counts(counts: DataFrame, out: str, checkpoint: str, name: str, keys: list[str]) -> StreamingQuery:
    """Write a streaming aggregation's updated rows per batch into ``out/batch_id=N``.

    Every BATCHES_PER_SNAPSHOT batches the current values of all keys are written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % BATCHES_PER_SNAPSHOT == 0:
            values = [c for c in batch.columns if c not in keys]
            before = current_counts(batch.sparkSession, out, keys, values, upto=batch_id - 1)
            batch = before.join(batch, keys, "left_anti").unionByName(batch)
        batch.write.mode("append").parquet(f"{out}/batch_id={batch_id}")

    return (
        counts.writeStream.queryName(name).outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def read_appended(spark: SparkSession, out: str, columns: list[str]) -> DataFrame:
    """All rows appended so far under ``out`` (the batch id column dropped)."""
    return spark.read.parquet(out).select(*columns)


def current_counts(spark: SparkSession, out: str, keys: list[str], values: list[str], upto: int | None = None) -> DataFrame:
    """The latest value of each key in a per-batch count log, by default after its last batch."""
    log = spark.read.parquet(out)
    if upto is None:
        upto = max((int(found[1]) for found in map(BATCH_FOLDER.search, log.inputFiles()) if found), default=0)
    since = log.filter(F.col("batch_id").between(upto - upto % BATCHES_PER_SNAPSHOT, upto))
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return since.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}") for c in values])


# ---------------------------------------------------------------- stream jobs


def parse_stream(lines: DataFrame, out: str, checkpoint: str) -> list[StreamingQuery]:
    """Store valid lines under ``out/valid`` and malformed ones under ``out/quarantine``."""
    valid, quarantine = parse_lines(lines)
    return append_outputs({"valid": valid, "quarantine": quarantine}, out, checkpoint)


def flagged_stream(lines: DataFrame, lexicon: DataFrame, out: str, checkpoint: str) -> list[StreamingQuery]:
    """Store flagged valid lines under ``out/flagged`` and malformed ones under ``out/quarantine``.

    The lexicon pattern is compiled once when the query starts.
    """
    valid, quarantine = parse_lines(lines)
    flagged = M.only_matched(valid, lexicon).select(
        "line_no", "id", "userid", "username", "hashtags", "date", "retweet_count", "label",
        F.col("text").alias("inputtext"), "match")
    return append_outputs({"flagged": flagged, "quarantine": quarantine}, out, checkpoint)


def daily_trend_counts(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Running ``(date, overallcount, hatecount)`` per parsed day of the valid lines."""
    valid = parse_lines(lines)[0]
    flagged = M.flag_posts(valid, lexicon)
    return (
        flagged.withColumn("date", parse_day("date"))
        .filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("overallcount"), F.count_if("flagged").alias("hatecount"))
    )


def keyword_counts(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Running ``(keyword, occurrences, n_lines)`` over the valid lines.

    Each line's array is folded to (keyword, occurrences in the line) inside
    the row, so one stateful aggregation per keyword is enough.
    """
    valid = parse_lines(lines)[0]
    pairs = M.compiled_terms(valid, lexicon)
    match = M.keyword_matches(F.col("text"), pairs)
    per_line = valid.filter(F.col("text").isNotNull()).select(match.alias("match")).select(
        F.explode(F.array_distinct("match")).alias("keyword"), "match")
    in_line = F.size(F.filter("match", lambda m: m == F.col("keyword")))
    return per_line.groupBy("keyword").agg(
        F.sum(in_line).cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("n_lines"))


def user_date_counts(lines: DataFrame) -> DataFrame:
    """Running posts per resolved user and raw date string."""
    valid = parse_lines(lines)[0]
    return (
        valid.withColumn("username", resolve_user())
        .filter(F.col("username").isNotNull() & F.col("date").isNotNull())
        .groupBy("username", "date")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def nth_posts(n: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """State handler that emits one row per user, once their ``n``-th distinct post has arrived.

    The state is the ids of the first ``n`` posts.  A batch is read piece by piece
    and never more than ``n`` of its posts are kept.
    """

    def handle(key: tuple, pieces: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = list(state.get[0]) if state.exists else []
        if len(seen) == n:
            return
        first = None
        for piece in pieces:
            fresh = piece[~piece["id"].isin(seen)]
            first = fresh if first is None else pd.concat([first, fresh])
            first = first.sort_values("line_no").drop_duplicates("id").head(n - len(seen))
        seen += first["id"].tolist()
        state.update((seen,))
        if len(seen) == n:
            last = first.iloc[-1]
            yield pd.DataFrame({"username": [key[0]], "line_no": [last["line_no"]], "arrived": [last["arrived"]], "ids": [seen]})

    return handle


def repeat_offenders(lines: DataFrame, lexicon: DataFrame, n: int = 3) -> DataFrame:
    """Each user once, as soon as their ``n``-th flagged post arrives.

    Returns ``username``, the ``line_no`` and ``arrived_at`` of that post, and the
    first ``ids``.  A redelivered post counts at its first line; lines without an
    id or a user are ignored.
    """
    flagged = M.flag_posts(parse_lines(lines)[0].withColumn("username", resolve_user()), lexicon).filter(
        F.col("flagged") & F.col("id").isNotNull() & F.col("username").isNotNull())
    # Times travel as numbers, whatever the session's time zone.
    found = flagged.select("username", "id", "line_no", F.unix_micros("arrived_at").alias("arrived")).groupBy("username").applyInPandasWithState(
        nth_posts(n), "username string, line_no bigint, arrived bigint, ids array<string>", "ids array<string>",
        "append", GroupStateTimeout.NoTimeout)
    return found.select("username", "line_no", F.timestamp_micros("arrived").alias("arrived_at"), "ids")


def running_warning(quiet_hours: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """State handler for one user's warning: when it began, when it was last renewed, and the ids that count.

    Emits the warnings a batch has begun or renewed.  The state goes once the
    stream's time has passed the lapse, whether or not the user posts again.
    """
    quiet = quiet_hours * 3_600_000_000

    def handle(key: tuple, pieces: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        began, last, ids = state.get if state.exists else (None, None, [])
        counted, changed = set(ids), {}
        lines = pd.concat([piece[["arrived", "line_no", "id"]] for piece in pieces])
        for line in lines.sort_values(["arrived", "line_no"]).itertuples():
            if began is None or line.arrived >= last + quiet:
                began, last, counted = line.arrived, line.arrived, set()
            elif line.id in counted:
                continue
            # A line may be older than those of the batch before.
            last = max(last, line.arrived)
            counted.add(line.id)
            changed[began] = (key[0], began, last, len(counted))
        lapse = (last + quiet) // 1000 + 1
        if lapse > state.getCurrentWatermarkMs():
            state.update((began, last, sorted(counted)))
            state.setTimeoutTimestamp(lapse)
        elif state.exists:
            state.remove()
        if changed:
            yield pd.DataFrame(list(changed.values()), columns=["username", "warned", "last", "posts"])

    return handle


def user_warnings(lines: DataFrame, lexicon: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """The warnings each batch begins or renews: ``username, warned_at, last_at, posts``.

    A flagged post warns its user; further ones within ``quiet_hours`` of the last
    renew the warning, each id once.  Lines may arrive up to a day out of order
    between batches; lines without an id or a user are ignored.
    """
    valid = parse_lines(lines.withWatermark("arrived_at", "1 day"))[0].withColumn("username", resolve_user())
    flagged = M.flag_posts(valid, lexicon).filter(F.col("flagged") & F.col("id").isNotNull() & F.col("username").isNotNull())
    # The arrival time itself carries the watermark.
    timed = flagged.select("username", "id", "line_no", "arrived_at", F.unix_micros("arrived_at").alias("arrived"))
    found = timed.groupBy("username").applyInPandasWithState(
        running_warning(quiet_hours), "username string, warned bigint, last bigint, posts bigint", "began bigint, last bigint, ids array<string>",
        "update", GroupStateTimeout.EventTimeTimeout)
    return found.select("username", F.timestamp_micros("warned").alias("warned_at"), F.timestamp_micros("last").alias("last_at"), "posts")


def with_lapse(warnings: DataFrame, lines: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Add ``lapsed_at``, NULL for warnings that still run when the latest of ``lines`` arrives."""
    lapse = F.col("last_at") + F.make_dt_interval(hours=F.lit(quiet_hours))
    latest = lines.select(F.max("arrived_at")).scalar()
    return warnings.withColumn("lapsed_at", F.when(lapse <= latest, lapse))


def day_problem(most_late: int = MOST_LATE_DAYS) -> Column:
    """Why a line's event day cannot count: ``undated``, ``ahead`` or ``late``; NULL if it can.

    A day may lie ``most_late`` days before the line's arrival day, or one day after it.
    """
    day, arrival = parse_day("date"), utc_day("arrived_at")
    return (F.when(day.isNull(), "undated").when(day > F.date_add(arrival, 1), "ahead")
            .when(day < F.date_sub(arrival, most_late), "late"))


def windowed_daily_flagged(lines: DataFrame, lexicon: DataFrame, most_late: int = MOST_LATE_DAYS) -> DataFrame:
    """Per event day, flagged and all valid lines, emitted once the day is final.

    Only lines whose day fits their arrival count, so one mistyped year cannot
    move the watermark; ``lines_set_aside`` gives the others.  The watermark
    trails the latest day by two days more than a line may be late, which means
    that no counted line ever comes after its day was emitted.
    """
    valid = parse_lines(lines)[0]
    flagged = M.flag_posts(valid.filter(day_problem(most_late).isNull()), lexicon)
    return (
        flagged.withColumn("event_time", F.to_timestamp(parse_day("date")))
        .withWatermark("event_time", f"{most_late + 2} days")
        .groupBy("event_time")
        .agg(F.count_if("flagged").alias("flagged"), F.count(F.lit(1)).alias("lines"))
        .select(F.to_date("event_time").alias("date"), "flagged", "lines")
    )


def lines_set_aside(lines: DataFrame, most_late: int = MOST_LATE_DAYS) -> DataFrame:
    """The valid lines no day counts: ``line_no``, ``arrived_at``, ``date`` and the ``reason``."""
    valid = parse_lines(lines)[0].withColumn("reason", day_problem(most_late))
    return valid.filter(F.col("reason").isNotNull()).select("line_no", "arrived_at", "date", "reason")


def append_rows(rows: DataFrame, out: str, checkpoint: str, name: str) -> StreamingQuery:
    """Append a stream's new rows, or the final ones of a watermarked aggregation, to Parquet files (exactly once)."""
    return (
        rows.writeStream.queryName(name).outputMode("append").format("parquet")
        .option("path", out).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def late_lines_report(lines: DataFrame) -> DataFrame:
    """Per UTC arrival day: valid lines, late lines (event day over a day before) and undated lines.

    Works on the line table as a batch; the raw dates are parsed once per
    distinct (arrival day, raw date) pair.
    """
    valid = parse_lines(lines)[0]
    per_raw = (
        valid.groupBy(utc_day("arrived_at").alias("arrival_day"), "date")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("day", parse_day("date"))
    )
    late = F.col("day").isNotNull() & (F.col("day") < F.date_sub("arrival_day", 1))
    return per_raw.groupBy("arrival_day").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("late"),
        F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("undated"),
    )
