"""Reviewing lexicons against the annotators' labels: comparing lists and finding missing words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.functions.posts import label_class
from lexiscope.operators.matching import flag_posts

# Runs of Unicode letters, marks, decimal digits and underscores.
WORD = r"[\p{L}\p{M}\p{Nd}_]+"
HARMFUL = ("hate", "offensive")


def compare_lexicons(posts: DataFrame, lexicons: dict[str, DataFrame]) -> DataFrame:
    """Per lexicon: ``flagged`` posts, those ``only_here``, and ``precision`` and ``recall`` against the labels.

    Precision is the harmful share of its flagged posts with a label, recall the
    flagged share of all harmful posts; NULL where there is nothing to divide by.
    All lexicons are counted in one pass over the posts.
    """
    label = label_class("label")
    rows = posts.filter(F.col("text").isNotNull()).select(
        "text", label.isNotNull().alias("labelled"), F.coalesce(label.isin(*HARMFUL), F.lit(False)).alias("harmful"))
    places = [f"in_{i}" for i in range(len(lexicons))]
    for place, terms in zip(places, lexicons.values(), strict=True):
        rows = flag_posts(rows, terms, flag=place)
    rows = rows.select("labelled", "harmful", F.array(*places).alias("flags"))
    hits = F.size(F.filter("flags", lambda flag: flag))

    def counts(place: int) -> Column:
        here = F.col("flags")[place]
        return F.struct(F.count_if(here).alias("flagged"), F.count_if(here & (hits == 1)).alias("only_here"),
                        F.count_if(here & F.col("labelled")).alias("labelled"), F.count_if(here & F.col("harmful")).alias("harmful"))

    totals = rows.agg(F.count_if("harmful").alias("all_harmful"), *(counts(i).alias(f"_{i}") for i in range(len(lexicons))))
    each = F.array(*(F.struct(F.lit(name).alias("lexicon"), F.col(f"_{i}").alias("n")) for i, name in enumerate(lexicons)))
    return totals.select("all_harmful", F.explode(each).alias("l")).select(
        "l.lexicon", "l.n.flagged", "l.n.only_here",
        F.try_divide("l.n.harmful", "l.n.labelled").alias("precision"), F.try_divide("l.n.harmful", "all_harmful").alias("recall"))


def labelled_words(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Labelled and harmful posts per word, among the labelled posts the lexicon does not flag.

    A word counts once per post, ignoring case.  The row with a NULL word counts
    the posts themselves.
    """
    label = label_class("label")
    missed = flag_posts(posts.filter(F.col("text").isNotNull() & label.isNotNull()), lexicon).filter("not flagged")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    return (
        missed.select(label.isin(*HARMFUL).alias("harmful"),
                      F.explode(F.concat(F.array(F.lit(None).cast("string")), words)).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("labelled"), F.count_if("harmful").alias("harmful"))
    )


def lexicon_candidates(words: DataFrame, fewest: int = 5) -> DataFrame:
    """Words of :func:`labelled_words` in ``fewest`` posts or more that are harmful more often than all posts.

    ``lift`` is the word's harmful share over that of all posts.
    """
    total = words.filter(F.col("word").isNull())
    all_labelled, all_harmful = (total.select(c).scalar() for c in ("labelled", "harmful"))
    wide = "decimal(19,0)"
    above = F.col("harmful").cast(wide) * all_labelled.cast(wide) > F.col("labelled").cast(wide) * all_harmful.cast(wide)
    return words.filter(F.col("word").isNotNull() & (F.col("labelled") >= fewest) & above).select(
        "word", "labelled", "harmful", ((F.col("harmful") / F.col("labelled")) / (all_harmful / all_labelled)).alias("lift"))
