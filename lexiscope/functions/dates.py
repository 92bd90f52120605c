"""Lenient date parsing for raw post dates and archived creation times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexiscope.functions.text import sql_strip, strip_ws

# Accepted spellings of a post day, after outer white space is removed.
_ISO = r"^(\d{4})-(\d{2})-(\d{2})$"
_ISO_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}:\d{2}:\d{2})$"
_SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_DASH = r"^(\d{1,2})-(\d{1,2})-(\d{4})$"


def _ymd(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-M-d")


def parse_day(col: Column | str) -> Column:
    """Raw date text to a calendar day; unknown spellings give NULL.

    Accepts ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` (time dropped, but it must
    be a valid time), ``M/d/yyyy`` and ``M-d-yyyy``; the date must exist.
    """
    s = strip_ws(col)

    def g(pat: str, i: int) -> Column:
        return F.regexp_extract(s, pat, i)

    iso_time_ok = F.try_to_timestamp(
        F.concat_ws(" ", F.lit("2000-01-01"), g(_ISO_TIME, 4)), F.lit("yyyy-MM-dd HH:mm:ss")
    ).isNotNull()
    return (
        F.when(s.rlike(_ISO), _ymd(g(_ISO, 1), g(_ISO, 2), g(_ISO, 3)))
        .when(s.rlike(_ISO_TIME) & iso_time_ok, _ymd(g(_ISO_TIME, 1), g(_ISO_TIME, 2), g(_ISO_TIME, 3)))
        .when(s.rlike(_SLASH), _ymd(g(_SLASH, 3), g(_SLASH, 1), g(_SLASH, 2)))
        .when(s.rlike(_DASH), _ymd(g(_DASH, 3), g(_DASH, 1), g(_DASH, 2)))
    )


def parse_day_sql(expr: str) -> str:
    """SQL text of :func:`parse_day` applied to the SQL expression ``expr``."""
    s = sql_strip(expr)
    forms = [
        (r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"),
        (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "%Y-%m-%d %H:%M:%S"),
        (r"^\d{1,2}/\d{1,2}/\d{4}$", "%m/%d/%Y"),
        (r"^\d{1,2}-\d{1,2}-\d{4}$", "%m-%d-%Y"),
    ]
    arms = " ".join(
        f"WHEN regexp_matches({s}, '{pat}') THEN CAST(try_strptime({s}, '{fmt}') AS DATE)"
        for pat, fmt in forms
    )
    return f"CASE {arms} END"


# Creation time with a UTC offset: yyyy-MM-dd HH:mm:ss followed by +hhmm / -hhmm.
_OFFSET_TIME = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})[+-]\d{4}\z"
# Twitter's classic spelling: EEE MMM dd HH:mm:ss +hhmm yyyy.
_CLASSIC = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{2}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]\d{4} (\d{4})\z"


def _local_wall_time(col: Column) -> Column:
    """The written local date-time of an offset time, without a shift to UTC."""
    return F.try_to_timestamp(F.regexp_extract(col, _OFFSET_TIME, 1), F.lit("yyyy-MM-dd HH:mm:ss"))


def month_in_offset(col: Column | str) -> Column:
    """``yyyy-MM`` of an offset time in its own local time, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    valid = c.rlike(_OFFSET_TIME) & _local_wall_time(c).isNotNull()
    return F.when(valid, F.substring(c, 1, 7))


def archive_day(col: Column | str) -> Column:
    """Calendar day written in an archived ``created_at`` value.

    ``yyyy-MM-dd HH:mm:ss+hhmm`` and bare ``yyyy-MM-dd`` give the written date
    in the value's own offset; ``EEE MMM dd HH:mm:ss +hhmm yyyy`` its written
    date; anything else NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    offset_ok = c.rlike(_OFFSET_TIME) & _local_wall_time(c).isNotNull()
    classic = F.try_to_date(
        F.concat_ws(" ", F.regexp_extract(c, _CLASSIC, 3), F.regexp_extract(c, _CLASSIC, 1),
                    F.regexp_extract(c, _CLASSIC, 2)),
        "yyyy MMM dd",
    )
    return (
        F.when(offset_ok, F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
        .when(c.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(_CLASSIC), classic)
    )


def utc_day(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    days = F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
