"""File sources and sinks: exact round trips through tab-separated and CSV files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lexiscope.functions.posts import POST_COLUMNS
from lexiscope.operators import matching as M
from lexiscope.operators import stores as S
from lexiscope.plans import batch, jobs, tables
from lexiscope.sources import files
from tests import brute

# Made-up values for the test: separators, quotes, newlines, outer spaces and Unicode.
ODD_ROWS = [
    ("1", "2", "a\tb", 'say "hi"\nthere', None, " 2016-06-01", "", "0", "crawl000/tweets_2016_06.tsv"),
    ("2", None, "  lead", "x,y;z\r\nw", "#a #b", "6/1/2016", "3", None, "crawl000/tweets_2016_06.tsv"),
    ("3", "4", "İ", " no-break ", '["a", "b"]', None, None, "hate", "crawl001/tweets_2016_07.tsv"),
]
SCHEMA = ", ".join(f"{c} string" for c in POST_COLUMNS + ["file_name"])


def _order(r):
    return tuple((v is not None, v or "") for v in r)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=_order)


def _expect(rows):
    return _sorted(tuple(None if v == "" else v for v in r) for r in rows)


def test_tsv_round_trip(spark, tmp_path, odd_dir):
    for df in (spark.createDataFrame(ODD_ROWS, SCHEMA), tables.posts(spark, odd_dir)):
        path = str(tmp_path / f"tsv-{df.count()}")
        files.write_posts_tsv(df.select(*POST_COLUMNS), path)
        back = files.read_posts_tsv(spark, path)
        assert back.columns == POST_COLUMNS
        assert _sorted(back.collect()) == _expect(
            [tuple(r) for r in df.select(*POST_COLUMNS).collect()])


def test_inferred_types_and_values(spark, tmp_path):
    # Made-up values: whole numbers throughout, numbers beside words, and dates in two spellings.
    rows = [("7", "1", "ann", "a\tb", None, "2016-06-01", "3", "0"), ("8", None, "12", 'x "y"\nz', "#a", "6/1/2016", "1.2K", "2")]
    files.write_posts_tsv(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in POST_COLUMNS)), str(tmp_path / "tsv"))
    back = files.read_posts_tsv(spark, str(tmp_path / "tsv"), infer=True)
    assert dict(back.dtypes) == {"id": "int", "userid": "int", "username": "string", "text": "string", "hashtags": "string",
                                 "date": "string", "retweet_count": "string", "label": "int"}
    assert sorted(map(tuple, back.collect())) == [
        (7, 1, "ann", "a\tb", None, "2016-06-01", "3", 0), (8, None, "12", 'x "y"\nz', "#a", "6/1/2016", "1.2K", 2)]


def test_crawl_files_keep_origin(spark, tmp_path, odd_dir):
    posts = tables.posts(spark, odd_dir)
    for parts in (1, 3):
        path = str(tmp_path / f"crawl-{parts}")
        files.write_posts_tsv(posts.repartition(parts), path, by_file=True)
        for same_columns in (False, True):
            back = files.read_crawl_files(spark, path, same_columns=same_columns)
            assert _sorted(back.collect()) == _expect([tuple(r) for r in posts.collect()])


def test_csv_export_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA).drop("file_name")
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    back = files.read_csv_strings(spark, path, df.columns)
    assert _sorted(back.collect()) == _expect([tuple(r) for r in df.collect()])


def test_sink_append_keeps_every_file(spark, odd_dir):
    stored = jobs.sink_append(spark, odd_dir)
    posts = tables.posts(spark, odd_dir)
    assert stored.exceptAll(posts).count() == 0 and posts.exceptAll(stored).count() == 0


def test_batch_run_from_files_feeds_the_reports(spark, small_dir, tmp_path):
    posts = tables.posts(spark, small_dir)
    lex = tables.core_lexicon(spark, small_dir)
    files.write_posts_tsv(posts.select(*POST_COLUMNS), f"{tmp_path}/posts")
    (tmp_path / "words.txt").write_text("\n".join(r.term for r in lex.orderBy("position").collect()) + "\n")
    store, results = f"{tmp_path}/store", []
    for _ in range(2):
        flagged = batch.moderate_files(spark, f"{tmp_path}/posts", f"{tmp_path}/words.txt", store)
        trend = S.daily_trend_report(batch.stored_trend(spark, store)).collect()
        users = S.top_users_report(batch.stored_counts(spark, store, "topuser")).collect()
        results.append((_sorted(flagged.drop("match").collect()), trend, users))
    assert results[0] == results[1]
    rows, trend, users = results[0]
    expected = M.match_keywords(posts, lex).filter("n_matches > 0")
    assert len(rows) == expected.count() > 0
    assert trend == jobs.daily_trend(spark, small_dir).orderBy("date").collect()
    assert [tuple(r) for r in users] == [tuple(r) for r in jobs.top_users(spark, small_dir).orderBy("rank").collect()]
    assert batch.stored_trend(spark, store).select("run_id").distinct().count() == 2


def test_single_line_files_are_split(spark, tmp_path):
    rows = spark.range(20_000).selectExpr(*(f"concat('{c} ', id) AS {c}" for c in POST_COLUMNS))
    files.write_posts_tsv(rows.coalesce(1), f"{tmp_path}/posts")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        back = files.read_posts_tsv(spark, f"{tmp_path}/posts", multiline=False)
        assert back.select(F.spark_partition_id()).distinct().count() > 1
        assert back.exceptAll(rows).count() == 0 and back.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_columns_follow_each_files_header(spark, tmp_path):
    values = {c: f"{c} value" for c in POST_COLUMNS}
    for name, order in (("007", POST_COLUMNS), ("010", POST_COLUMNS[::-1])):
        folder = tmp_path / f"file_name={name}"
        folder.mkdir()
        (folder / "part.csv").write_text("\t".join(order) + "\n" + "\t".join(values[c] for c in order) + "\n")
    expected = tuple(values[c] for c in POST_COLUMNS)
    assert _sorted(files.read_crawl_files(spark, str(tmp_path)).collect()) == [(*expected, "007"), (*expected, "010")]
    with pytest.raises(Exception, match="columns in another order"):
        files.read_crawl_files(spark, str(tmp_path), same_columns=True).collect()
    assert [tuple(r) for r in files.read_posts_tsv(spark, str(tmp_path / "file_name=010")).select(*POST_COLUMNS).collect()] == [expected]


def test_append_keeps_numeric_file_names(spark, tmp_path):
    rows = [r[:-1] + (name,) for r, name in zip(ODD_ROWS, ("007", "010", "7"), strict=True)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/posts.parquet")
    assert _sorted(jobs.sink_append(spark, str(tmp_path)).collect()) == _sorted(rows)


def test_dashboard_from_files(spark, small_dir, tmp_path):
    files.write_posts_tsv(tables.posts(spark, small_dir), f"{tmp_path}/crawl", by_file=True)
    terms = tables.core_lexicon(spark, small_dir).orderBy("position").collect()
    (tmp_path / "words.txt").write_text("\n".join(r.term for r in terms) + "\n", encoding="utf-8")
    for name in ("trend_store", "user_day_store"):
        tables.table(spark, small_dir, name).write.parquet(f"{tmp_path}/store/{name}")
    first, again = (sorted(map(tuple, batch.refresh_dashboard(
        spark, f"{tmp_path}/crawl", f"{tmp_path}/words.txt", f"{tmp_path}/store").collect())) for _ in range(2))
    assert first == again

    # The fresh counts replace those of earlier runs; keys without a fresh count keep theirs.
    old = {(r.series, r.date): r["count"] for r in S.current_trend_store(tables.table(spark, small_dir, "trend_store")).collect()}
    for series, counts in (("dailytrend", jobs.daily_flagged_counts), ("overalldailytrend", jobs.daily_overall_counts)):
        old |= {(series, r.date): r["count"] for r in counts(spark, small_dir).collect() if r.date != ""}
    expect = {}
    for (series, raw), count in old.items():
        day = brute.parse_day(raw)
        if day and dt.date(2016, 6, 1) <= day <= dt.date(2017, 6, 1):
            expect[series, day.isoformat()] = expect.get((series, day.isoformat()), 0) + count
    overall = {x: y for (series, x), y in expect.items() if series == "overalldailytrend"}
    assert {x: y for chart, x, y in first if chart == "overall"} == overall
    assert {x: y for chart, x, y in first if chart == "toxic"} == {x: expect.get(("dailytrend", x), 0) for x in overall}
    assert sum(chart == "users" for chart, _, _ in first) == 50


def test_dashboard_run_follows_runs_of_a_fast_clock(spark, tmp_path):
    # Made-up posts and a made-up earlier run that is dated far ahead.
    post = dict.fromkeys(POST_COLUMNS, "1") | {"date": "2016-07-01", "username": "ann", "text": "a badword here"}
    files.write_posts_tsv(spark.createDataFrame([(*(post[c] for c in POST_COLUMNS), "one")], SCHEMA), f"{tmp_path}/crawl", by_file=True)
    (tmp_path / "words.txt").write_text("badword\n")
    spark.sql("SELECT 'overalldailytrend' series, '2016-07-01' date, 9L count, 5L run_id, timestamp'2100-01-01' written_at").write.parquet(f"{tmp_path}/store/trend_store")
    points = batch.refresh_dashboard(spark, f"{tmp_path}/crawl", f"{tmp_path}/words.txt", f"{tmp_path}/store").collect()
    assert {(r.chart, r.y) for r in points if r.x in ("2016-07-01", "ann")} == {("overall", 1), ("toxic", 1), ("users", 1)}


def test_no_post_file_is_too_large_for_one_reader(spark, tmp_path):
    posts = spark.range(0, 120_000, 1, 1).select(*[F.concat(F.lit(f"{c} "), "id").alias(c) for c in POST_COLUMNS])
    files.write_posts_tsv(posts, f"{tmp_path}/posts")
    read = files.read_posts_tsv(spark, f"{tmp_path}/posts")
    assert max(r["count"] for r in read.groupBy(F.input_file_name()).count().collect()) <= 50_000
    assert read.exceptAll(posts).isEmpty() and read.count() == 120_000
