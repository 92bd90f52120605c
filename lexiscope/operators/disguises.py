"""Altered spellings of lexicon terms, found through an index of deletion variants.

Two words at most two edits apart have a variant in common when up to two
characters are deleted from each.  Every distinct word of the posts is counted
first, so the variants are made once per word and not once per post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{Nd}_]+"
SHORTEST_TERM, MOST_EDITS = 5, 2


def without_one(word: Column) -> Column:
    """All spellings of ``word`` with one character deleted."""
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def deletion_variants(word: Column) -> Column:
    """The word, and its spellings with one or two characters deleted; it must have at least two."""
    once = without_one(word)
    return F.array_distinct(F.concat(F.array(word), once, F.flatten(F.transform(once, without_one))))


def word_posts(flagged: DataFrame) -> DataFrame:
    """Per lower-cased ``word``, the ``posts`` that hold it and those the lexicon ``missed``."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower))
    return (flagged.select("flagged", F.explode(words).alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_if(~F.col("flagged")).alias("missed")))


def disguised_terms(flagged: DataFrame, canonical: DataFrame) -> DataFrame:
    """``term``, ``word``, their ``distance`` of one or two edits, and the word's ``posts`` and ``missed``.

    ``flagged`` are posts with their flag, ``canonical`` the case-folded lexicon.
    Terms of several words or fewer than five characters are left out, and words
    that are terms themselves are no disguise.
    """
    terms = canonical.filter(F.col("term").rlike(f"^{WORD}$") & (F.length("term") >= SHORTEST_TERM)).select("term_key", "term")
    size = terms.select(F.min(F.length("term_key")).alias("least"), F.max(F.length("term_key")).alias("most")).first()
    # Words of other lengths are near no term, and a very long one would have very many variants.
    near = F.length("word").between((size.least or 0) - MOST_EDITS, (size.most or 0) + MOST_EDITS)
    words = (word_posts(flagged).filter(near)
             .join(canonical.select(F.col("term_key").alias("word")), "word", "left_anti"))
    variants = terms.select("term_key", "term", F.explode(deletion_variants(F.col("term_key"))).alias("variant"))
    pairs = (words.select("word", "posts", "missed", F.explode(deletion_variants(F.col("word"))).alias("variant"))
             .join(variants, "variant").drop("variant").distinct())
    distance = F.levenshtein("term_key", "word")
    return pairs.withColumn("distance", distance).filter(F.col("distance") <= MOST_EDITS).select("term", "word", "distance", "posts", "missed")
