"""Daily counts, user rankings and post cleaning against pandas versions of the same rules."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from lexiscope.operators import posts as P
from lexiscope.operators import trends as T
from lexiscope.operators import matching as M
from lexiscope.plans import jobs, tables
from tests import brute

START, END = dt.date(2016, 6, 1), dt.date(2017, 6, 1)


@pytest.fixture(scope="module")
def frame(spark, odd_dir):
    """The odd posts in pandas with the brute-force day and flag of each row."""
    lex = tables.core_lexicon(spark, odd_dir).collect()
    canon = {}
    for r in sorted(lex, key=lambda r: r.position):
        canon[r.term.lower()] = r.term
    df = pd.read_parquet(f"{odd_dir}/posts.parquet").astype(object)
    df = df.where(pd.notna(df), None)
    df["day"] = [brute.parse_day(v) for v in df["date"]]
    df["flagged"] = [bool(brute.match_keywords(t, canon)) for t in df["text"]]
    df["user"] = [u if u is not None else i for u, i in zip(df["username"], df["userid"])]
    return df


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _key(t):
    return tuple((x is not None, "" if x is None else str(x)) for x in t)


def test_parse_post_dates(spark, odd_dir, frame):
    got = {r.raw_date: (r.day, r.n_posts) for r in jobs.parse_post_dates(spark, odd_dir).collect()}
    counts = frame.groupby("date", dropna=False).size()
    assert len(got) == frame["date"].nunique(dropna=False)
    for raw, n in counts.items():
        raw = None if pd.isna(raw) else raw
        assert got[raw] == (brute.parse_day(raw), n), raw


def test_made_up_date_spellings(spark):
    values = ["2016-06-01", " 2016-06-01", "6/1/2016", "06-01-2016", "2016-06-01 12:30:00",
              "2016-06-01 25:00:00", "2016-13-45", "2/30/2016", "2/29/2016", "not-a-date", "",
              None, "2016-6-1", " 2016-06-01\t", "2016-06-01T12:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "date string")
    got = [r.day for r in P.with_day(df).collect()]
    assert got == [brute.parse_day(v) for v in values]


def test_daily_tables(spark, odd_dir, frame):
    dated = frame[frame["date"].notna()]
    overall = dated.groupby("date").size().to_dict()
    flagged = dated[dated["flagged"]].groupby("date").size().to_dict()
    assert {r.date: r["count"] for r in jobs.daily_overall_counts(spark, odd_dir).collect()} == overall
    assert {r.date: r["count"] for r in jobs.daily_flagged_counts(spark, odd_dir).collect()} == flagged
    cube = jobs.daily_counts_cube(spark, odd_dir).collect()
    totals = [r for r in cube if r.is_total]
    assert len(totals) == 1 and totals[0].date is None and totals[0]["count"] == len(dated)
    assert {r.date: r["count"] for r in cube if not r.is_total} == overall


def test_user_tables(spark, odd_dir, frame):
    kept = frame[frame["user"].notna() & frame["date"].notna()]
    expect = kept.groupby(["user", "date"]).size().to_dict()
    got = {(r.username, r.date): r["count"] for r in jobs.user_daily_counts(spark, odd_dir).collect()}
    assert got == expect
    in_range = kept[[d is not None and START <= d <= END for d in kept["day"]]]
    totals = in_range.groupby("user").size().to_dict()
    assert {r.username: r["count"] for r in jobs.user_totals(spark, odd_dir).collect()} == totals
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:50]
    top = jobs.top_users(spark, odd_dir).orderBy("rank").collect()
    assert [(r.rank, r.username, r["count"]) for r in top] == [
        (i + 1, u, c) for i, (u, c) in enumerate(ranked)]


def test_daily_trend_and_rolling_week(spark, odd_dir, frame):
    dated = frame[frame["day"].notna()]
    per_day = dated.groupby("day").agg(n=("flagged", "size"), f=("flagged", "sum"))
    trend = {r.date: (r.overallcount, r.hatecount) for r in jobs.daily_trend(spark, odd_dir).collect()}
    assert trend == {d: (int(v.n), int(v.f)) for d, v in per_day.iterrows() if START <= d <= END}
    rolling = {r.date: (r.overall_7d, r.flagged_7d) for r in jobs.rolling_weekly_trend(spark, odd_dir).collect()}
    expect = {}
    for d in trend:
        win = per_day[[d - dt.timedelta(days=6) <= x <= d for x in per_day.index]]
        expect[d] = (int(win.n.sum()), int(win.f.sum()))
    assert rolling == expect


def test_flagged_last_week(spark, odd_dir, frame):
    dated = frame[frame["day"].notna()]
    as_of = max(dated["day"])
    week = dated[[as_of - dt.timedelta(days=6) <= d <= as_of for d in dated["day"]]]
    r = jobs.flagged_last_week(spark, odd_dir).collect()[0]
    assert (r.as_of, r.posts, r.flagged) == (as_of, len(week), int(week["flagged"].sum()))


def test_posts_dedup(spark, odd_dir, frame):
    cols = ["id", "userid", "username", "text", "hashtags", "date", "retweet_count", "label", "file_name"]
    expect = {}
    for row in frame[cols].itertuples(index=False):
        cur = expect.get(row.id)
        rank = (tuple(_neg(row.file_name)), tuple(_key(tuple(row[1:8]))))
        if cur is None or rank < cur[0]:
            expect[row.id] = (rank, tuple(row))
    got = {r.id: tuple(r[c] for c in cols) for r in jobs.posts_dedup(spark, odd_dir).collect()}
    assert got == {k: v[1] for k, v in expect.items()}


def _neg(s):
    return [-b for b in s.encode("utf-8")] + [1]


def test_validate_posts(spark, odd_dir, frame):
    def reasons(r):
        out = []
        if brute.parse_day(r.date) is None:
            out.append("bad_date")
        if r.label is not None and r.label.strip() not in ("0", "1", "2"):
            out.append("bad_label")
        rt = r.retweet_count
        if rt is not None and not (rt.strip() and all(c in "0123456789" for c in rt.strip())):
            out.append("bad_retweet_count")
        if r.text is None or r.text.strip() == "":
            out.append("no_text")
        if r.username is None and r.userid is None:
            out.append("no_user")
        return out

    expect = sorted((r.id, r.file_name, tuple(reasons(r))) for r in frame.itertuples() if reasons(r))
    got = sorted((r.id, r.file_name, tuple(r.reasons)) for r in jobs.validate_posts(spark, odd_dir).collect())
    assert got == expect
    clean = jobs.clean_posts(spark, odd_dir)
    assert clean.count() == len(frame) - len(expect) > 0
    assert clean.exceptAll(tables.posts(spark, odd_dir)).count() == 0


def test_last_file_wins(spark, odd_dir, frame):
    dated = frame[frame["date"].notna()]
    expect = {}
    for (fname, date), g in dated.groupby(["file_name", "date"]):
        for series, n in (("overalldailytrend", len(g)), ("dailytrend", int(g["flagged"].sum()))):
            if n > 0 and ((series, date) not in expect or fname > expect[(series, date)][1]):
                expect[(series, date)] = (n, fname)
    got = {(r.series, r.date): (r["count"], r.file_name)
           for r in jobs.daily_counts_last_file_wins(spark, odd_dir).collect()}
    assert got == expect


def test_last_file_wins_with_a_null_file_name(spark):
    # Rows made up for the test: a date seen under a NULL file name only, and
    # one seen under both a NULL and a named file.
    rows = [(None, "2016-06-01", True), (None, "2016-06-02", False),
            ("crawl001/a.tsv", "2016-06-02", True), ("crawl001/a.tsv", "2016-06-02", False)]
    posts = spark.createDataFrame(rows, "file_name string, date string, flagged boolean")
    got = {(r.series, r.date): (r["count"], r.file_name)
           for r in T.daily_counts_last_file_wins(posts).collect()}
    assert got == {
        ("overalldailytrend", "2016-06-01"): (1, None),
        ("dailytrend", "2016-06-01"): (1, None),
        ("overalldailytrend", "2016-06-02"): (2, "crawl001/a.tsv"),
        ("dailytrend", "2016-06-02"): (1, "crawl001/a.tsv"),
    }


def test_limit_posts_is_repeatable(spark, odd_dir):
    posts = tables.posts(spark, odd_dir)
    a = P.limit_posts(posts, 100).collect()
    b = P.limit_posts(posts.repartition(7), 100).collect()
    assert a == b and len(a) == 100
    assert [r.id for r in a] == sorted(r.id for r in a)


def test_limit_posts_sorts_few_rows(spark, odd_dir):
    posts = tables.posts(spark, odd_dir)
    rows = sorted((tuple((v is not None, v or "") for v in r) for r in posts.collect()))
    for n in (1, 10, len(rows) - 1, len(rows) + 5):
        got = [tuple((v is not None, v or "") for v in r) for r in P.limit_posts(posts, n).collect()]
        assert got == rows[:n]
    assert posts.filter(P.among_first(posts, 10)).count() < 0.5 * len(rows)
    nulls = spark.createDataFrame([(None,)] * 3 + [("1",), ("12345",), ("12345",)], "id string")
    assert [nulls.filter(P.among_first(nulls, n)).count() for n in (2, 4, 5, 9)] == [3, 4, 6, 6]


def test_flag_counts_agree_with_match_counts(spark, odd_dir):
    posts = tables.posts(spark, odd_dir)
    lex = tables.core_lexicon(spark, odd_dir)
    n_flag = M.flag_posts(posts, lex).filter("flagged").count()
    n_match = M.match_keywords(posts, lex).filter("n_matches > 0").count()
    assert n_flag == n_match and T.daily_flagged_counts(M.flag_posts(posts, lex)).count() > 0
