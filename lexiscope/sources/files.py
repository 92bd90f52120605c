"""File sources and sinks: tab-separated crawl files, word-list text files, CSV exports.

Crawl files are tab-separated with a header row, which names their columns in
any order.  All values are read as strings, and quoted ones may hold line
breaks.  The writers use the same dialect, so a
write followed by a read returns every value, except that an empty string
comes back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lexiscope.functions.posts import POST_COLUMNS

# One dialect for reading and writing: quotes around values holding the
# separator, quotes or line breaks, quotes doubled inside them.
_DIALECT = {"quote": '"', "escape": '"', "multiLine": "true"}
# A file whose values hold line breaks is read by one task, so none is written with more posts.
POSTS_PER_FILE = 50_000


def read_posts_tsv(spark: SparkSession, path: str | list[str], infer: bool = False,
                   multiline: bool = True) -> DataFrame:
    """Tab-separated post files with a header, columns taken by header name.

    With ``infer`` the reader infers each column's type (an extra pass over
    the data); otherwise the eight post columns are read as strings.  Without
    ``multiline`` no value may hold a line break, and many tasks share a large file.
    """
    reader = spark.read.options(sep="\t", header="true", **_DIALECT).option("multiLine", multiline)
    if infer:
        return reader.option("inferSchema", "true").csv(path)
    return reader.csv(path).select(*POST_COLUMNS)


def read_crawl_files(spark: SparkSession, root: str, multiline: bool = True, same_columns: bool = False) -> DataFrame:
    """Every crawl file under ``root`` in one scan, with ``file_name`` of origin.

    Files are laid out as one folder per crawl file (``file_name=<name>``);
    the folder value is the file of origin, so splitting a crawl file into
    more parts changes no row.  Each file's own header says which column is
    which, so a first pass collects the headers.  With ``same_columns``, all files
    must have their columns in the order of the first one; each is then read once,
    and a file that differs ends the job with an error.  ``multiline`` is as in
    :func:`read_posts_tsv`.
    """
    places = [f"_c{i}" for i in range(len(POST_COLUMNS))]
    schema = StructType([StructField(c, StringType()) for c in [*places, "file_name"]])
    rows = (spark.read.options(sep="\t", basePath=root, **_DIALECT).option("multiLine", multiline).schema(schema).csv(root)
            .withColumn("path", F.col("_metadata.file_path")))
    names = F.array(*places)
    is_header = F.col(places[0]).isin(POST_COLUMNS) & F.array_sort(names).eqNullSafe(F.array(*map(F.lit, sorted(POST_COLUMNS))))
    if same_columns:
        first = spark.read.options(sep="\t", header="true", basePath=root, **_DIALECT).option("multiLine", multiline).csv(root).columns[:len(POST_COLUMNS)]
        if sorted(first) != sorted(POST_COLUMNS):
            raise ValueError(f"the first crawl file under {root} has no header with the columns {', '.join(POST_COLUMNS)}")
        other = F.raise_error(F.concat(F.lit("columns in another order than in the first crawl file: "), "path")).cast("boolean")
        is_post = F.when(~F.coalesce(is_header, F.lit(False)), True).when(names == F.array(*map(F.lit, first)), False).otherwise(other)
        return rows.filter(is_post).select(*(F.col(places[first.index(c)]).alias(c) for c in POST_COLUMNS), "file_name")
    headers = rows.filter(is_header).select("path", names.alias("names")).distinct()
    layouts = headers.select("names").distinct().limit(2).collect()
    posts = rows.filter(~F.coalesce(is_header, F.lit(False)))
    if len(layouts) == 1:
        return posts.select(*(F.col(places[layouts[0].names.index(c)]).alias(c) for c in POST_COLUMNS), "file_name")
    return posts.join(headers, "path").select(
        *(names[F.array_position("names", F.lit(c)).cast("int") - 1].alias(c) for c in POST_COLUMNS), "file_name")


def write_posts_tsv(df: DataFrame, path: str, by_file: bool = False, mode: str = "errorifexists") -> None:
    """Write posts as tab-separated files with a header (one folder per file_name if ``by_file``).

    No file has more than POSTS_PER_FILE posts, so that many tasks can share the reading.
    """
    writer = df.write.mode(mode).options(
        sep="\t", header="true", maxRecordsPerFile=POSTS_PER_FILE, ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false", emptyValue="", nullValue="", **_DIALECT)
    if by_file:
        writer = writer.partitionBy("file_name")
    writer.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Comma-separated export with a header; values keep outer spaces."""
    df.write.mode(mode).options(
        header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
        emptyValue="", nullValue="", **_DIALECT).csv(path)


def read_csv_strings(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV export back with every column as a string."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.options(header="true", **_DIALECT).schema(schema).csv(path)


def read_word_lists(spark: SparkSession, path: str) -> DataFrame:
    """Word-list text files to ``(lexicon, position, line)``, one row per line.

    Each file is a list named after its base name without extension; lines
    keep their order (1-based), repeats and blank lines.  Word lists are small,
    so each file is read whole and cut into lines inside one task.
    """
    whole = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1).alias("lexicon"),
        F.regexp_replace("value", r"\n$", "").alias("value"),
    )
    return whole.select(
        "lexicon", F.posexplode(F.split("value", "\n", -1)).alias("pos0", "line")
    ).select("lexicon", (F.col("pos0") + 1).cast("bigint").alias("position"), "line")
