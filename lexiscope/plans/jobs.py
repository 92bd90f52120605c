"""One function per report or stored table, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder of Parquet tables (posts, archive_tweets,
lexicon_lines, annotated_terms, trend_store, user_day_store, post_lines).
Jobs that store tables write them under a fresh folder in the shared folder
the session names for checkpoints (see :mod:`lexiscope.session`) and return
what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.functions.dates import month_in_offset
from lexiscope.functions.posts import label_class, resolve_user
from lexiscope.operators import accounts as A
from lexiscope.operators import audience as U
from lexiscope.operators import disguises as D
from lexiscope.operators import groups as G
from lexiscope.operators import keywords as K
from lexiscope.operators import lexicon as L
from lexiscope.operators import lexicon_review as R
from lexiscope.operators import matching as M
from lexiscope.operators import posts as P
from lexiscope.operators import stores as S
from lexiscope.operators import trends as T
from lexiscope.plans import loads, reflags, tables
from lexiscope.session import new_output_dir
from lexiscope.sources import files

# ---------------------------------------------------------------- lexicons


def scan_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-list lines as ordered, stripped terms (blank lines kept as '')."""
    return L.scan_lexicon(tables.table(spark, tables_dir, "lexicon_lines"))


def scan_annotated_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid annotated lines as (position, term, pos, abusive); invalid lines are stored aside."""
    good, bad = L.parse_annotated(tables.table(spark, tables_dir, "annotated_terms"))
    out = new_output_dir(spark, "annotated-quarantine")
    bad.write.mode("overwrite").parquet(out)
    return good


def lexicon_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The core terms folded by case: one row per lower-cased term, spelled as its last line."""
    return L.lexicon_canonical(tables.core_lexicon(spark, tables_dir))


def lexicon_alpha_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core terms starting with an ASCII letter, the only ones the case-sensitive matcher takes."""
    return L.lexicon_alpha_terms(tables.core_lexicon(spark, tables_dir))


def lexicon_abusive_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words marked abusive in the annotated list, as a plain lexicon in list order."""
    return tables.abusive_lexicon(spark, tables_dir)


def lexicon_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core and annex lists merged, core first, one ranked row per term ignoring case."""
    return L.lexicon_union(tables.table(spark, tables_dir, "lexicon_lines"))


def lexicon_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined lexicon of both word lists and the abusive annotated words, stored."""
    good, bad = L.parse_annotated(tables.table(spark, tables_dir, "annotated_terms"))
    out = new_output_dir(spark, "lexicon")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    combined = L.lexicon_prepare(tables.table(spark, tables_dir, "lexicon_lines"),
                                 good.filter("abusive").select("position", "term"))
    combined.write.mode("overwrite").parquet(f"{out}/combined")
    return spark.read.parquet(f"{out}/combined")


def nested_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of core terms where one is made of whole words of the other.

    Such pairs are where the longest-match rule decides which term is reported.
    """
    return L.nested_terms(L.lexicon_canonical(tables.core_lexicon(spark, tables_dir)))


def lexicon_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each available lexicon flags in the same posts, what only it flags, and how that fits the labels."""
    lines = tables.table(spark, tables_dir, "lexicon_lines")
    return R.compare_lexicons(tables.posts(spark, tables_dir), {
        "core": L.lexicon_terms(lines, "core"), "annex": L.lexicon_terms(lines, "annex"),
        "annotated": tables.abusive_lexicon(spark, tables_dir)})


def lexicon_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words typical of harmful posts that the core lexicon misses.

    The counted words are stored, as they are read again for their totals.
    """
    out = new_output_dir(spark, "labelled-words")
    R.labelled_words(tables.posts(spark, tables_dir), tables.core_lexicon(spark, tables_dir)).write.parquet(out)
    return R.lexicon_candidates(spark.read.parquet(out))


def unmatched_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core terms that no post matches (anti-join with the matched keywords)."""
    lex = tables.core_lexicon(spark, tables_dir)
    matched = M.match_keywords(tables.posts(spark, tables_dir), lex)
    used = K.occurrences(matched).select("keyword").distinct()
    canon = L.lexicon_canonical(lex).select("term", "first_position")
    return canon.join(used, canon["term"] == used["keyword"], "left_anti")

# ---------------------------------------------------------------- matchers


def match_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every core term in each post: whole words, case ignored, longest first, in the lexicon's spelling."""
    return M.match_keywords(tables.posts(spark, tables_dir), tables.core_lexicon(spark, tables_dir))


def match_keywords_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main matcher's results against the large abusive lexicon.

    Texts and terms are joined, so the lexicon may have any size.
    """
    return M.match_keywords_join(tables.posts(spark, tables_dir), tables.abusive_lexicon(spark, tables_dir))


def match_case_sensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-word matches with case kept, the first listed term winning, as written in the post."""
    alpha = L.lexicon_alpha_terms(tables.core_lexicon(spark, tables_dir))
    return M.match_case_sensitive(tables.posts(spark, tables_dir), alpha).select("id", "text", "match", "n_matches")


def match_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first white-space-delimited core term in each lower-cased post, or an empty string."""
    return M.match_first(tables.posts(spark, tables_dir), tables.core_lexicon(spark, tables_dir)).select(
        "id", "text", "matched")


def disguised_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings one or two edits from a core term, with the posts that hold them and those the lexicon misses."""
    return D.disguised_terms(_flagged_posts(spark, tables_dir), L.lexicon_canonical(tables.core_lexicon(spark, tables_dir)))


def reflag_posts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """What a changed word list does to the flagged posts: the posts whose matches differ, old and new.

    All posts are flagged with the core list and stored; then the list loses its terms
    without a tag and gains the annex, and only posts with a changed term are matched again.
    """
    out, posts = store or new_output_dir(spark, "reflagged"), tables.posts(spark, tables_dir)
    reflags.start(posts, tables.core_lexicon(spark, tables_dir), out)
    return reflags.apply_word_list(posts, tables.tagged_lexicon(spark, tables_dir), out).select("id", "file_name", "old_match", "new_match")

# ---------------------------------------------------------------- posts


def _flagged_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.flag_posts(tables.posts(spark, tables_dir), tables.core_lexicon(spark, tables_dir))


def parse_post_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw date with its leniently parsed day and number of posts."""
    return P.parse_post_dates(tables.posts(spark, tables_dir))


def posts_in_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose parsed day lies in the report range, with the day added."""
    return P.posts_in_date_range(tables.posts(spark, tables_dir))


def posts_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id, the copy from the latest crawl file."""
    return P.posts_dedup(tables.posts(spark, tables_dir))


def validate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing a check, with reasons; clean and quarantined rows are stored."""
    return P.quarantined(_validated_posts(spark, tables_dir))


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that pass every check, unchanged."""
    return _validated_posts(spark, tables_dir).filter("outcome = 'clean'").select(*tables.POSTS_COLUMNS)


def _validated_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All posts with their problems, checked once and stored in a folder per outcome."""
    out = new_output_dir(spark, "validated-posts")
    P.post_outcomes(tables.posts(spark, tables_dir)).write.partitionBy("outcome").parquet(out)
    return spark.read.parquet(out)


def limit_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable trial sample: the first 50,000 posts by id."""
    return P.limit_posts(tables.posts(spark, tables_dir), 50_000)


def normalize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived tweets mapped into the common post columns."""
    return P.normalize_archive(tables.table(spark, tables_dir, "archive_tweets"))


def month_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month of each archived creation time, in its own UTC offset."""
    archive = tables.table(spark, tables_dir, "archive_tweets")
    return (archive.groupBy("created_at").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("created_at", month_in_offset("created_at").alias("month"), "n_rows"))


def ingest_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both post sources in one common table, stored and read back."""
    merged = P.ingest_all_sources(tables.posts(spark, tables_dir),
                                  tables.table(spark, tables_dir, "archive_tweets"))
    out = new_output_dir(spark, "common-posts")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)

# ---------------------------------------------------------------- daily counts


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and flagged posts per parsed day in the report range, straight from the posts."""
    return T.daily_trend(_flagged_posts(spark, tables_dir))


def daily_flagged_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged posts per raw date value (the stored daily trend table)."""
    return T.daily_flagged_counts(_flagged_posts(spark, tables_dir))


def daily_overall_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All posts per raw date value (the stored overall daily table)."""
    return T.daily_overall_counts(tables.posts(spark, tables_dir))


def daily_counts_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per raw date value with a grand-total row."""
    return T.daily_counts_cube(tables.posts(spark, tables_dir))


def user_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All posts per user and raw date value (the stored user-day table)."""
    return T.user_daily_counts(tables.posts(spark, tables_dir))


def user_daily_flagged_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged posts per user and raw date value."""
    return T.user_daily_counts(_flagged_posts(spark, tables_dir).filter("flagged"))


def user_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's posts on parsed days in the report range."""
    return T.dated_user_totals(T.user_daily_counts(tables.posts(spark, tables_dir)))


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 users with most posts in the report range."""
    return T.top_n(user_totals(spark, tables_dir), "count", 50)


def top_flagged_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 users with most flagged posts in the report range."""
    return T.top_n(T.dated_user_totals(user_daily_flagged_counts(spark, tables_dir)), "count", 50)


def daily_counts_last_file_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily tables as a file-by-file run leaves them: a later file's count replaces an earlier one."""
    return T.daily_counts_last_file_wins(_flagged_posts(spark, tables_dir))


def user_flag_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, flagged posts and flagged share per user."""
    return T.user_flag_rate(_flagged_posts(spark, tables_dir))


def user_weekly_flag_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, flagged posts and flagged share per user and ISO week (starting Monday)."""
    return T.user_weekly_flag_rate(_flagged_posts(spark, tables_dir))


def rolling_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and flagged posts over the seven days ending at each day of the report range."""
    return T.rolling_weekly_trend(_flagged_posts(spark, tables_dir))


def daily_flagged_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged posts and the retweets they drew per day of the report range."""
    return T.daily_flagged_reach(_flagged_posts(spark, tables_dir))


def flagged_last_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and flagged posts in the seven days ending at the latest day."""
    return T.flagged_last_week(_flagged_posts(spark, tables_dir))


def flagged_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with over twice the flagged posts of the four weeks before, and the keyword that rose most."""
    return K.flagged_spikes(M.match_keywords(tables.posts(spark, tables_dir), tables.core_lexicon(spark, tables_dir),
                                             keep_null_text=True))


def incremental_trend_load(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Daily counts kept current while crawl files are loaded one by one, each post counted once.

    With a ``store`` folder, only files not loaded there before are read.
    """
    out = store or new_output_dir(spark, "trend-loads")
    loads.load_files(tables.posts(spark, tables_dir), tables.core_lexicon(spark, tables_dir), out)
    return loads.loaded_trend(spark, out)


def account_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account behind flagged posts of either source, with its counts and most frequent keyword.

    The activity per account, day and keyword is stored, as the report reads it several times.
    """
    merged = P.ingest_all_sources(tables.posts(spark, tables_dir), tables.table(spark, tables_dir, "archive_tweets"))
    out = new_output_dir(spark, "account-activity")
    A.account_activity(M.match_keywords(merged, tables.core_lexicon(spark, tables_dir), keep_null_text=True)).write.parquet(out)
    return A.account_report(spark.read.parquet(out))


def coordinated_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts of both sources that post the same links on the same days."""
    merged = P.ingest_all_sources(tables.posts(spark, tables_dir), tables.table(spark, tables_dir, "archive_tweets"))
    out = new_output_dir(spark, "account-links")
    G.account_links(M.flag_posts(merged, tables.core_lexicon(spark, tables_dir))).write.parquet(out)
    return G.coordinated_accounts(spark.read.parquet(out))


def returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated users of each month who post again in each later one, from stored sketches per day."""
    out = new_output_dir(spark, "daily-users")
    U.daily_user_sketches(tables.posts(spark, tables_dir)).write.parquet(out)
    return U.returning_users(spark.read.parquet(out))


def target_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The handles that flagged posts of both sources mention, how many accounts do, and when most did within a week."""
    merged = P.ingest_all_sources(tables.posts(spark, tables_dir), tables.table(spark, tables_dir, "archive_tweets"))
    out = new_output_dir(spark, "mentions")
    U.mentioned_handles(M.flag_posts(merged, tables.core_lexicon(spark, tables_dir)).filter("flagged")).write.parquet(out)
    return U.target_report(spark.read.parquet(out), merged)


def trend_last_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts over the last month, the last six months and all time."""
    return T.trend_last_months(_flagged_posts(spark, tables_dir))


def monthly_trend_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly posts and flagged posts per source over the common post table."""
    merged = P.ingest_all_sources(tables.posts(spark, tables_dir),
                                  tables.table(spark, tables_dir, "archive_tweets"))
    flagged = M.flag_posts(merged.filter(F.col("day").isNotNull()), tables.core_lexicon(spark, tables_dir))
    return (
        flagged.groupBy("source", F.date_format("day", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("posts"), F.count_if("flagged").alias("flagged"))
    )


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled posts per annotator label and lexicon flag."""
    flagged = _flagged_posts(spark, tables_dir).filter(F.col("text").isNotNull())
    return (
        flagged.withColumn("label", label_class("label"))
        .filter(F.col("label").isNotNull())
        .groupBy("label", "flagged")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def term_label_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword, the share of labelled posts carrying it that are labelled hateful or offensive."""
    posts = tables.posts(spark, tables_dir).withColumn("label", label_class("label")).filter(
        F.col("label").isNotNull())
    matched = M.match_keywords(posts, tables.core_lexicon(spark, tables_dir))
    per_row = matched.select("label", F.explode(F.array_distinct("match")).alias("keyword"))
    return (
        per_row.groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("labelled"),
             F.count_if(F.col("label").isin("hate", "offensive")).alias("harmful"))
        .withColumn("precision", F.col("harmful") / F.col("labelled"))
    )


def approx_daily_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per day from mergeable HyperLogLog++ sketches (1% relative error)."""
    posts = P.with_day(tables.posts(spark, tables_dir)).withColumn("user", resolve_user())
    return (
        posts.filter(F.col("day").isNotNull() & F.col("user").isNotNull())
        .groupBy(F.col("day").alias("date"))
        .agg(F.approx_count_distinct("user", 0.01).cast("double").alias("users_est"),
             F.count(F.lit(1)).alias("n_rows"))
    )

# ---------------------------------------------------------------- keywords


def _matched_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.match_keywords(tables.posts(spark, tables_dir), tables.core_lexicon(spark, tables_dir))


def keyword_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and distinct posts per keyword."""
    return K.keyword_frequency(_matched_posts(spark, tables_dir))


def keyword_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and distinct posts per keyword and parsed day."""
    return K.keyword_daily_counts(P.with_day(_matched_posts(spark, tables_dir)))


def keyword_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each keyword first and last occurs in the posts, and its busiest day."""
    return K.keyword_first_seen(K.keyword_daily_counts(P.with_day(_matched_posts(spark, tables_dir))))


def flagged_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags with their posts, flagged posts and flagged share."""
    return K.flagged_hashtags(_flagged_posts(spark, tables_dir))


def keyword_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of keywords found in the same post, with the posts carrying both."""
    return K.keyword_cooccurrence(_matched_posts(spark, tables_dir))


def approx_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent keywords with their counts."""
    return K.approx_top_keywords(_matched_posts(spark, tables_dir), 20)


def top_keywords_last_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent keywords in the week ending at the latest parsed day."""
    posts = tables.posts(spark, tables_dir)
    daily = T.day_counts(posts.withColumn("flagged", F.lit(False)))
    as_of = T.latest_day(daily)
    in_week = P.with_day(posts).filter(
        (F.col("day") <= as_of) & (F.col("day") >= F.date_sub(as_of, 6)))
    matched = M.match_keywords(in_week, tables.core_lexicon(spark, tables_dir))
    return K.top_keywords(matched, 10)


def _keyword_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    archive = tables.table(spark, tables_dir, "archive_tweets").filter(F.col("created_at").isNotNull())
    lex = tables.core_lexicon(spark, tables_dir, with_tag=True)
    matched = M.match_keywords(archive.select("created_at", "full_text"), lex.select("position", "term"),
                               text_col="full_text")
    return K.keyword_occurrences(matched, L.lexicon_tags(lex))


def keyword_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence time of each keyword in the archived tweets, sorted, with its tag."""
    return K.keyword_index(_keyword_occurrences(spark, tables_dir))


def distinct_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tags present in the keyword index."""
    return K.distinct_tags(_keyword_occurrences(spark, tables_dir))


def keywords_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag's sorted keywords from the keyword index."""
    return K.keywords_by_tag(_keyword_occurrences(spark, tables_dir))


def keyword_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per keyword and local month of its archived creation times."""
    return K.keyword_monthly_counts(_keyword_occurrences(spark, tables_dir)).orderBy("keyword", "month")


def keyword_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The occurrence months of the most frequent keyword of a tag, repeats kept."""
    return K.keyword_dates(_keyword_occurrences(spark, tables_dir), "hate").orderBy("month")


def keyword_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the keyword occurrences, then serve tags, keywords per tag and monthly counts.

    Stored are the index, with one array of times per keyword, and its rows, one
    per occurrence and sorted by keyword within each file.  Tag lists and
    monthly counts are read from the rows: a keyword holding a large share of
    all occurrences then spreads over many files and tasks.
    """
    out = new_output_dir(spark, "keyword-index")
    occ = _keyword_occurrences(spark, tables_dir)
    occ.sortWithinPartitions("keyword", "created_at").write.mode("overwrite").parquet(f"{out}/occurrences")
    stored = spark.read.parquet(f"{out}/occurrences")
    K.keyword_index(stored).write.mode("overwrite").parquet(f"{out}/index")
    K.distinct_tags(stored).write.mode("overwrite").parquet(f"{out}/tags")
    K.keywords_by_tag(stored).write.mode("overwrite").parquet(f"{out}/keywords_by_tag")
    return K.keyword_monthly_counts(stored).orderBy("keyword", "month")

# ---------------------------------------------------------------- stores and reports


def current_trend_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily table's current state: the latest write of each key."""
    return S.current_trend_store(tables.table(spark, tables_dir, "trend_store"))


def trend_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily trend as it stood after each batch run."""
    return S.trend_history(tables.table(spark, tables_dir, "trend_store"))


def daily_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's daily trend from the stored tables, ascending by day."""
    return S.daily_trend_report(tables.table(spark, tables_dir, "trend_store"))


def top_users_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's top 50 users from the stored user-day table."""
    return S.top_users_report(tables.table(spark, tables_dir, "user_day_store"))


def sink_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge fresh daily counts into the stored trend table; the result is a new snapshot."""
    old = S.current_trend_store(tables.table(spark, tables_dir, "trend_store"))
    flagged = _flagged_posts(spark, tables_dir)
    new = (T.daily_flagged_counts(flagged).withColumn("series", F.lit("dailytrend"))
           .unionByName(T.daily_overall_counts(flagged).withColumn("series", F.lit("overalldailytrend"))))
    merged = S.upsert_counts(old, new, ["series", "date"])
    out = new_output_dir(spark, "trend-snapshot")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _by_crawl_file(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame]]:
    """Name and posts of every crawl file, in name order.

    The posts are first staged in one pass, partitioned by file_name, so each
    file reads only its own partition instead of scanning every post again.
    The file names are a small list (one per crawl file) read from the
    staged folder's partitions.
    """
    posts, staged = tables.posts(spark, tables_dir), new_output_dir(spark, "staged-posts")
    posts.write.partitionBy("file_name").parquet(staged)
    # With the declared schema a name such as 007 stays text.
    by_file = spark.read.schema(posts.schema).parquet(staged)
    names = [r.file_name for r in by_file.select("file_name").distinct().orderBy("file_name").collect()]
    return [(name, by_file.filter(F.col("file_name").eqNullSafe(name)).select(*tables.POSTS_COLUMNS)) for name in names]


def sink_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each crawl file's rows to one stored table, one write per file in name order."""
    out = new_output_dir(spark, "appended-posts")
    for _, posts in _by_crawl_file(spark, tables_dir):
        posts.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the flagged posts without the match array as CSV with a header, read back."""
    from lexiscope.plans.batch import flagged_table

    flagged = flagged_table(tables.posts(spark, tables_dir), tables.core_lexicon(spark, tables_dir))
    cols = [c for c in flagged.columns if c != "match"]
    out = new_output_dir(spark, "flagged-csv")
    files.write_csv(flagged.select(*cols), out)
    return files.read_csv_strings(spark, out, cols)


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of a batch run: input, posts with text, flagged posts and each count table."""
    from lexiscope.plans.batch import run_counts as counts

    return counts(tables.posts(spark, tables_dir), tables.core_lexicon(spark, tables_dir))


def batch_moderation_run(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The batch job: match all posts and store flagged posts and the three count tables.

    With a ``store`` folder the run is added to those already there.
    """
    from lexiscope.plans.batch import moderate

    return moderate(spark, tables.posts(spark, tables_dir), tables.core_lexicon(spark, tables_dir),
                    store or new_output_dir(spark, "moderation"))

# ---------------------------------------------------------------- learned flagger


def learned_flagger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on labelled posts and score every post with text.

    Returns ``id, split, label_class, lexicon_flagged, model_score,
    model_flagged``: split is 'train' or 'test' for labelled posts and
    'unlabelled' for the rest; the held-out rows measure the model, and
    unlabelled rows with ``model_flagged`` and not ``lexicon_flagged`` are the
    posts the lexicon misses.  The de-duplicated, matched posts are written
    once so the training passes re-read them instead of recomputing the matching.
    """
    from lexiscope.operators import classifier as C

    out = new_output_dir(spark, "learned-flagger")
    deduped = P.posts_dedup(tables.posts(spark, tables_dir))
    matched = M.match_keywords(deduped, tables.core_lexicon(spark, tables_dir))
    C.with_split(matched.drop("match")).write.mode("overwrite").parquet(f"{out}/posts")
    posts = spark.read.parquet(f"{out}/posts")
    model = C.train_flagger(posts.filter(F.col("split") == "train"))
    scored = C.score_posts(model, posts.withColumn("lexicon_flagged", F.col("n_matches") > 0))
    return scored.select("id", "split", "label_class", "lexicon_flagged", "model_score", "model_flagged")
