"""Streaming reports, each taking ``(spark, tables_dir)``.

Each job reads ``post_lines`` as a stream, runs to the end of what has
arrived and returns the stored result read back.  Results and checkpoint lie in
the folder ``store``; a further call with the same folder takes only what has
arrived since.  Without one, a job starts afresh in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiscope.plans import tables
from lexiscope.session import new_output_dir
from lexiscope.streaming import jobs as J
from lexiscope.streaming.lines import read_line_stream

# A long backlog is worked off in batches of this many files where the order of lines does not matter.
FILES_PER_BATCH = 64

_VALID = ["line_no", "arrived_at", "id", "userid", "username", "text", "hashtags", "date",
          "retweet_count", "label"]
_FLAGGED = ["line_no", "id", "userid", "username", "hashtags", "date", "retweet_count", "label",
            "inputtext", "match"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_stream(spark, tables.table_path(tables_dir, "post_lines"), FILES_PER_BATCH)


def _lines_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream for jobs that depend on when a line arrived.

    Files are not listed by the times of their lines, so a backlog cut by files could
    bring old lines after new ones.  It is one batch instead, which a job can sort.
    """
    return read_line_stream(spark, tables.table_path(tables_dir, "post_lines"))


def stream_parse_lines(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Post lines parsed as they arrive; header and malformed lines are set aside."""
    out = store or new_output_dir(spark, "parsed-lines")
    J.run_to_end(*J.parse_stream(_lines(spark, tables_dir), out, f"{out}/_checkpoint"))
    return J.read_appended(spark, f"{out}/valid", _VALID)


def stream_flagged_posts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Flagged posts appended to a stored table as lines arrive."""
    out = store or new_output_dir(spark, "flagged-lines")
    lex = tables.core_lexicon(spark, tables_dir)
    J.run_to_end(*J.flagged_stream(_lines(spark, tables_dir), lex, out, f"{out}/_checkpoint"))
    return J.read_appended(spark, f"{out}/flagged", _FLAGGED)


def stream_daily_trend(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Daily overall and flagged counts kept current over the line stream."""
    out = store or new_output_dir(spark, "stream-daily-trend")
    counts = J.daily_trend_counts(_lines(spark, tables_dir), tables.core_lexicon(spark, tables_dir))
    J.run_to_end(J.update_counts(counts, f"{out}/counts", f"{out}/_checkpoint", "daily_trend", ["date"]))
    return J.current_counts(spark, f"{out}/counts", ["date"], ["overallcount", "hatecount"])


def stream_keyword_counts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Keyword occurrences kept current over the line stream."""
    out = store or new_output_dir(spark, "stream-keywords")
    counts = J.keyword_counts(_lines(spark, tables_dir), tables.core_lexicon(spark, tables_dir))
    J.run_to_end(J.update_counts(counts, f"{out}/counts", f"{out}/_checkpoint", "keyword_counts", ["keyword"]))
    return J.current_counts(spark, f"{out}/counts", ["keyword"], ["occurrences", "n_lines"])


def stream_user_daily_counts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Posts per user and raw date kept current over the line stream."""
    out = store or new_output_dir(spark, "stream-user-days")
    counts = J.user_date_counts(_lines(spark, tables_dir))
    J.run_to_end(J.update_counts(counts, f"{out}/counts", f"{out}/_checkpoint", "user_daily_counts", ["username", "date"]))
    return J.current_counts(spark, f"{out}/counts", ["username", "date"], ["count"])


def stream_repeat_offenders(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Each user once, reported as soon as their third flagged post arrives."""
    out = store or new_output_dir(spark, "stream-repeat-offenders")
    found = J.repeat_offenders(_lines_in_order(spark, tables_dir), tables.core_lexicon(spark, tables_dir))
    J.run_to_end(J.append_rows(found, f"{out}/users", f"{out}/_checkpoint", "repeat_offenders"))
    return spark.read.parquet(f"{out}/users")


def stream_user_warnings(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Warnings of users who post flagged content, which lapse after 30 days without more."""
    out = store or new_output_dir(spark, "stream-user-warnings")
    found = J.user_warnings(_lines_in_order(spark, tables_dir), tables.core_lexicon(spark, tables_dir))
    J.run_to_end(J.update_counts(found, f"{out}/warnings", f"{out}/_checkpoint", "user_warnings", ["username", "warned_at"]))
    current = J.current_counts(spark, f"{out}/warnings", ["username", "warned_at"], ["last_at", "posts"])
    return J.with_lapse(current, tables.table(spark, tables_dir, "post_lines"))


def stream_windowed_daily_flagged(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Each day's flagged count, emitted once late lines can no longer change it.

    Lines whose day does not fit their arrival are stored beside it, under ``aside``.
    """
    out = store or new_output_dir(spark, "stream-final-days")
    counts = J.windowed_daily_flagged(_lines_in_order(spark, tables_dir), tables.core_lexicon(spark, tables_dir))
    J.run_to_end(J.append_rows(counts, f"{out}/days", f"{out}/_checkpoint", "final_days"))
    aside = J.lines_set_aside(_lines(spark, tables_dir))
    J.run_to_end(J.append_rows(aside, f"{out}/aside", f"{out}/_aside_checkpoint", "lines_set_aside"))
    return spark.read.parquet(f"{out}/days")


def late_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day of the line stream: valid, late and undated lines."""
    return J.late_lines_report(tables.table(spark, tables_dir, "post_lines"))
