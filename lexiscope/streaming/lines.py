"""Parsing tab-separated post lines, for streams and static tables alike.

A line is the eight post fields joined by tabs.  A header line repeats the
column names; a malformed line splits into some other number of fields.
The same column expressions parse a streaming DataFrame and a static one,
so the batch reports over the line table and the streaming jobs agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lexiscope.functions.posts import POST_COLUMNS

HEADER_LINE = "\t".join(POST_COLUMNS)

LINE_SCHEMA = StructType([
    StructField("line_no", LongType()),
    StructField("arrived_at", TimestampType()),
    StructField("value", StringType()),
])


def _fields(value: Column) -> Column:
    return F.split(value, "\t", -1)


def line_kind(value: Column | str = "value") -> Column:
    """'header', 'valid' or 'malformed'."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v == F.lit(HEADER_LINE), F.lit("header"))
        .when(F.size(_fields(v)) == len(POST_COLUMNS), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``(line_no, arrived_at, value)`` lines into ``(valid, quarantine)``.

    valid: ``line_no, arrived_at`` and the eight post fields, an empty field
    read as NULL.  quarantine: ``line_no, value`` of lines that are neither a
    header nor valid.  Header lines go to neither.
    """
    kinded = lines.withColumn("_kind", line_kind("value"))
    parts = _fields(F.col("value"))
    fields = [F.nullif(parts.getItem(i), F.lit("")).alias(c) for i, c in enumerate(POST_COLUMNS)]
    valid = kinded.filter(F.col("_kind") == "valid").select("line_no", "arrived_at", *fields)
    quarantine = kinded.filter(F.col("_kind") == "malformed").select("line_no", "value")
    return valid, quarantine


def table_glob(path: str) -> str:
    """A glob naming ``path`` itself, so a single-file table can be read as a stream.

    The streaming file source lists a folder; a glob on the last path
    element lets it take one file, or a folder of files, alike.
    """
    head, _, last = path.rstrip("/").rpartition("/")
    if not last or any(ch in last for ch in "*?[{"):
        return path
    return f"{head}/[{last[0]}]{last[1:]}"


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of ``(line_no, arrived_at, value)`` from Parquet files under ``path``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_glob(path))
