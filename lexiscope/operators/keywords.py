"""Keyword statistics over match arrays: frequencies, trends, pairs and the keyword index.

Inputs are matched rows with a ``match`` array (see
:func:`lexiscope.operators.matching.match_keywords`).  Keyword keys are
bounded by the lexicon, so every aggregation here combines map-side before
its shuffle; distinct-post counts are planned by Spark as a two-level
aggregation on (keyword, id), which spreads a hot keyword over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.functions.dates import month_in_offset, parse_day
from lexiscope.operators.posts import held, parse_post_dates
from lexiscope.operators.trends import top_n


def occurrences(matched: DataFrame, *keep: str) -> DataFrame:
    """One row per match element: ``keyword`` plus the ``keep`` columns.

    The outer form keeps Spark from copying the match expression into a filter
    below, which would match every text twice.
    """
    return matched.select(*keep, F.explode_outer("match").alias("keyword")).filter(F.col("keyword").isNotNull())


def posts_and_keywords(matched: DataFrame, *keep: str) -> DataFrame:
    """One row per post, with a NULL ``keyword``, and one per match element.

    Every row has the ``keep`` columns and ``flagged``.  One aggregation by keyword
    then counts posts, flagged posts and occurrences together.
    """
    found = F.coalesce("match", F.array().cast("array<string>"))
    rows = F.concat(F.array(F.lit(None).cast("string")), found)
    return matched.select(*keep, (F.size(found) > 0).alias("flagged"), F.explode(rows).alias("keyword"))


def keyword_frequency(matched: DataFrame, id_col: str = "id", n_col: str = "n_posts") -> DataFrame:
    """Occurrences and distinct posts per reported keyword."""
    return (
        occurrences(matched, id_col)
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct(id_col).alias(n_col))
    )


def keyword_daily_counts(matched_days: DataFrame) -> DataFrame:
    """Occurrences and distinct posts per keyword and parsed day (rows without a day dropped)."""
    return (
        occurrences(matched_days.filter(F.col("day").isNotNull()), "id", "day")
        .groupBy("keyword", "day")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("id").alias("n_posts"))
    )


def keyword_pairs(match: Column) -> Column:
    """Unordered pairs of a row's distinct keywords, ``a < b`` by code point."""
    kws = F.array_sort(F.array_distinct(match))
    n = F.size(kws)
    idx = F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda i: i < n)

    def pairs_from(i: Column) -> Column:
        js = F.filter(F.sequence(i + 1, F.greatest(n - 1, i + 1)), lambda j: j < n)
        return F.transform(js, lambda j: F.struct(F.get(kws, i).alias("keyword_a"),
                                                  F.get(kws, j).alias("keyword_b")))

    return F.flatten(F.transform(idx, pairs_from))


def keyword_cooccurrence(matched: DataFrame) -> DataFrame:
    """Posts carrying each pair of distinct keywords."""
    return (
        matched.select(F.explode(F.when(F.size("match") > 1, keyword_pairs(F.col("match")))).alias("p"))
        .groupBy("p.keyword_a", "p.keyword_b")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def top_keywords(matched: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keywords with most occurrences, ranked, ties by keyword."""
    counts = occurrences(matched).groupBy("keyword").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_n(counts, "occurrences", n, key="keyword")


def approx_top_keywords(matched: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent keywords with their counts.

    Keywords are bounded by the lexicon, so the counts are exact: each task
    keeps one counter per keyword and the shuffle moves a few hundred rows,
    tighter than any sketch at no extra cost.
    """
    ranked = top_keywords(matched, n)
    return ranked.select("rank", "keyword", F.col("occurrences").cast("double").alias("occurrences_est"))


def keyword_occurrences(archive_matched: DataFrame, tags: DataFrame) -> DataFrame:
    """``(tag, keyword, created_at)`` per match in archived tweets with a creation time.

    ``tags`` is ``(keyword, tag)``, one row per keyword (the lexicon, small).
    """
    occ = occurrences(archive_matched.filter(F.col("created_at").isNotNull()), "created_at")
    return occ.join(tags, "keyword", "left").select("tag", "keyword", "created_at")


def keyword_index(occ: DataFrame) -> DataFrame:
    """The keyword index: every occurrence time per keyword and tag, sorted.

    Equal times are counted before they are gathered, so each travels once.
    """
    times = occ.groupBy("tag", "keyword", "created_at").agg(F.count(F.lit(1)).cast("int").alias("n"))
    repeated = F.transform(F.sort_array(F.collect_list(F.struct("created_at", "n"))),
                           lambda t: F.array_repeat(t["created_at"], t["n"]))
    return times.groupBy("tag", "keyword").agg(F.flatten(repeated).alias("dates"))


def distinct_tags(index: DataFrame) -> DataFrame:
    """Non-NULL tags of a keyword index or of its occurrence rows."""
    return index.filter(F.col("tag").isNotNull()).select("tag").distinct()


def keywords_by_tag(index: DataFrame) -> DataFrame:
    """Each tag's sorted distinct keywords, from a keyword index or its occurrence rows.

    Pairs are made distinct first, so the per-tag sets hold at most the
    lexicon's keywords however many occurrences there are.
    """
    return (
        index.filter(F.col("tag").isNotNull())
        .select("tag", "keyword").distinct()
        .groupBy("tag")
        .agg(F.array_sort(F.collect_set("keyword")).alias("keywords"))
        .withColumn("n_keywords", F.size("keywords").cast("int"))
    )


def keyword_monthly_counts(occ: DataFrame) -> DataFrame:
    """Occurrences per keyword and local month of their creation times.

    Counted from the occurrences directly, by raw creation time first (one
    month parse per distinct time) and then by month.
    """
    return (
        occ.groupBy("tag", "keyword", "created_at").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("month", month_in_offset("created_at"))
        .filter(F.col("month").isNotNull())
        .groupBy("tag", "keyword", "month")
        .agg(F.sum("n").alias("occurrences"))
    )


def keyword_dates(occ: DataFrame, tag: str = "hate") -> DataFrame:
    """The months of every occurrence of the tag's most frequent keyword, repeats kept."""
    tagged = occ.filter(F.col("tag") == tag)
    counts = tagged.groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    best = top_n(counts, "n", 1, key="keyword").select("keyword")
    return (
        tagged.join(F.broadcast(best), "keyword")
        .select("tag", "keyword", month_in_offset("created_at").alias("month"))
        .filter(F.col("month").isNotNull())
    )


def keyword_first_seen(daily: DataFrame) -> DataFrame:
    """Per keyword: first and last day it occurs, its peak day and the occurrences there.

    ``daily`` is :func:`keyword_daily_counts` (one row per keyword and day,
    bounded by keywords times days).  The peak is the day with most
    occurrences, the earliest on ties.
    """
    epoch_day = F.datediff("day", F.lit("1970-01-01").cast("date"))
    peak = F.max_by(F.struct("day", "occurrences"), F.struct("occurrences", (-epoch_day).alias("_early")))
    return (
        daily.groupBy("keyword")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), peak.alias("_peak"),
             F.sum("occurrences").alias("occurrences"), F.count(F.lit(1)).alias("active_days"))
        .select("keyword", "first_day", "last_day", F.col("_peak.day").alias("peak_day"),
                F.col("_peak.occurrences").alias("peak_occurrences"), "occurrences", "active_days")
    )


def post_hashtags(hashtags: Column) -> Column:
    """Distinct lower-cased tags of a raw hashtags field, whatever its layout.

    Tags are runs of Unicode letters, their marks, digits and underscore, with or without
    a leading '#', so ``#a #b`` and a bracketed quoted list give the same tags.
    """
    tags = F.regexp_extract_all(F.lower(hashtags), F.lit(r"([\p{L}\p{M}\p{N}_]+)"), 1)
    return F.array_distinct(tags)


def flagged_hashtags(flagged: DataFrame) -> DataFrame:
    """Per hashtag: posts carrying it, flagged posts among them and the flagged share.

    ``flagged`` has ``hashtags`` and a boolean ``flagged``; a tag repeated in
    one post counts once.  A hot tag is absorbed by partial aggregation.
    """
    tagged = flagged.filter(F.col("hashtags").isNotNull()).select(
        F.explode(post_hashtags(F.col("hashtags"))).alias("hashtag"), "flagged")
    return (
        tagged.groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("posts"), F.count_if("flagged").alias("flagged"))
        .withColumn("flagged_share", F.col("flagged") / F.col("posts"))
    )


def flagged_spikes(matched: DataFrame, days_before: int = 28, times: int = 2) -> DataFrame:
    """Days whose flagged posts exceed ``times`` the mean of the ``days_before`` days before.

    Returns ``date, overall, flagged, baseline`` and ``top_keyword``, the keyword
    that rose most above its own mean of those days.  Days without posts count as
    0; days with a shorter history give no row.  ``matched`` keeps the posts
    without text.

    Rows are counted per raw date and keyword before any day is parsed, so the
    windows see at most one row per keyword and calendar day.
    """
    by_date = (posts_and_keywords(matched.filter(F.col("date").isNotNull()), "date")
               .groupBy("date", "keyword").agg(F.count(F.lit(1)).alias("n"), F.count_if("flagged").alias("flagged")))
    is_total = F.col("keyword").isNull()
    by_day = (by_date.withColumn("day", parse_day("date")).filter(held(F.col("day").isNotNull(), "n"))
              .groupBy("day", "keyword").agg(F.sum("n").alias("n"), F.sum("flagged").alias("flagged"))
              .withColumn("level", F.when(is_total, F.col("flagged")).otherwise(F.col("n"))))
    before = Window.partitionBy("keyword").orderBy(F.unix_date("day")).rangeBetween(-days_before, -1)
    dated = by_day.withColumn("before", F.coalesce(F.sum("level").over(before), F.lit(0)))
    # Whole numbers: the rise above the mean, times the number of days.
    rise = F.col("level") * days_before - F.col("before")
    per_day = dated.groupBy("day").agg(
        F.max(F.when(is_total, F.col("n"))).alias("overall"), F.max(F.when(is_total, F.col("flagged"))).alias("flagged"),
        F.max(F.when(is_total, F.col("before"))).alias("before"),
        F.min_by("keyword", F.when(~is_total, F.struct(-rise, "keyword"))).alias("top_keyword"))
    first_day = parse_post_dates(matched).select(F.min("day")).scalar()
    return per_day.filter(
        (F.col("flagged") * days_before > times * F.col("before")) & (F.col("day") >= F.date_add(first_day, days_before))
    ).select(F.col("day").alias("date"), "overall", "flagged", (F.col("before") / days_before).alias("baseline"), "top_keyword")
