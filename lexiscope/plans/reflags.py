"""Flagged posts kept right when the word list changes, without matching every post again.

``start`` flags all posts once and stores, beside the flagged ones, an index from
words to the ids of the posts that hold them.  A later word list is compared with
the stored one: only posts with a word of an added, removed or respelled term can
change, and only these are matched again.

Every table is appended to under a ``version``, and the word list comes last:
without it, what a stopped run has left is ignored.  The rows of an id's latest
version count.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.operators import matching as M
from lexiscope.operators.lexicon import lexicon_canonical

WORD = "[a-z0-9_]+"
INDEX_PARTS = 64


def _append(rows: DataFrame, store: str, table: str, version: int, *parts: str) -> None:
    rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version", *parts).parquet(f"{store}/{table}")


def _terms(lexicon: DataFrame) -> DataFrame:
    """What decides the matches of a word list: its terms, case folded, and their spelling."""
    return lexicon_canonical(lexicon).select("term_key", "term", F.col("last_position").alias("position"))


def _versions(spark: SparkSession, store: str) -> list[int]:
    """The versions whose word list is stored, oldest first: one for each change of the list."""
    return sorted(r.version for r in spark.read.parquet(f"{store}/lexicon").select("version").distinct().collect())


def start(posts: DataFrame, lexicon: DataFrame, store: str) -> None:
    """Flag all posts for the first time and index their words; ``store`` must be a new folder.

    ``posts`` needs ``id``, never NULL, and ``text``; other columns are kept.
    """
    version = time.time_ns() // 1_000_000
    _append(M.only_matched(posts, lexicon), store, "posts", version)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    index = posts.select("id", F.explode(words).alias("word")).withColumn("part", _index_part())
    index.repartition("part", F.xxhash64("id") % INDEX_PARTS).write.partitionBy("part").parquet(f"{store}/index")
    _append(_terms(lexicon), store, "lexicon", version)


def _index_part() -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(INDEX_PARTS)).cast("int")


def changed_terms(old: DataFrame, new: DataFrame) -> DataFrame:
    """``term_key`` of the terms that only one of two lists has, or that are spelled differently."""
    left, right = (terms.select("term_key", F.col("term").alias(name)) for terms, name in ((old, "old"), (new, "new")))
    return left.join(right, "term_key", "full_outer").filter(~F.col("old").eqNullSafe(F.col("new"))).select("term_key")


def affected_posts(posts: DataFrame, changed: DataFrame, store: str) -> DataFrame:
    """The posts that hold the longest word of a changed term, found in the stored index.

    A term's words stand in a text as whole words wherever the term occurs.  Terms
    without an ASCII letter, digit or underscore are looked for in the texts.
    """
    found = F.regexp_extract_all("term_key", F.lit(WORD), F.lit(0))
    longest = F.array_max(F.transform(found, lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))))["word"]
    words = changed.select(longest.alias("word")).distinct()
    parts = [r.part for r in words.filter("word is not null").select(_index_part().alias("part")).distinct().collect()]
    index = posts.sparkSession.read.parquet(f"{store}/index").filter(F.col("part").isin(parts))
    ids = index.join(words, "word").select("id")
    wordless = changed.filter(longest.isNull()).select("term_key")
    if not wordless.isEmpty():
        holding = M.only_matched(posts, wordless.select(F.lit(1).alias("position"), F.col("term_key").alias("term")))
        ids = ids.union(holding.select("id"))
    return posts.join(ids.distinct(), "id", "left_semi").select(*posts.columns)


def apply_word_list(posts: DataFrame, lexicon: DataFrame, store: str) -> DataFrame:
    """Bring the stored flagged posts in line with a changed word list.

    ``posts`` are those ``start`` was given.  Returns each post whose matches
    changed, with ``old_match`` and ``new_match``.  A list that is in force already
    changes nothing.
    """
    spark, version = posts.sparkSession, time.time_ns() // 1_000_000
    stored = spark.read.parquet(f"{store}/lexicon").filter(F.col("version") == _versions(spark, store)[-1])
    changed = changed_terms(stored, _terms(lexicon))
    empty = F.array().cast("array<string>")
    if changed.isEmpty():
        return posts.limit(0).select(*posts.columns, empty.alias("old_match"), empty.alias("new_match"))
    again = M.match_keywords(affected_posts(posts, changed, store), stored.select("position", "term"))
    again = again.drop("n_matches").withColumnRenamed("match", "old_match")
    _append(M.match_keywords(again, lexicon).drop("n_matches"), store, "posts", version)
    _append(_terms(lexicon), store, "lexicon", version)
    written = spark.read.parquet(f"{store}/posts/version={version}")
    return written.filter("old_match != match").withColumnRenamed("match", "new_match").select(*posts.columns, "old_match", "new_match")


def flagged_posts(spark: SparkSession, store: str) -> DataFrame:
    """The posts flagged under the word list in force, each with its ``match``."""
    versions = _versions(spark, store)
    rows = spark.read.parquet(f"{store}/posts").filter(F.col("version").isin(versions))
    # Posts matched again since the start; the others need no comparison.
    latest = rows.filter(F.col("version") > versions[0]).groupBy("id").agg(F.max("version").alias("latest"))
    current = rows.join(latest, "id", "left").filter((F.col("version") == F.coalesce("latest", F.lit(versions[0]))) & (F.size("match") > 0))
    return current.drop("version", "latest", "old_match")
