"""Source merging, label comparisons, per-user rates and run sizes against pandas versions."""

from __future__ import annotations

import calendar
import collections
import datetime as dt
import re

import pandas as pd
import pytest

from lexiscope.plans import jobs, tables
from tests import brute

START, END = dt.date(2016, 6, 1), dt.date(2017, 6, 1)
_WS = re.compile(r"^\s+|\s+$")


def _strip(v):
    return None if v is None else _WS.sub("", v)


def _label(v):
    s = (_strip(v) or "").lower() if v is not None else None
    return {"0": "hate", "hate": "hate", "1": "offensive", "offensive": "offensive",
            "2": "neither", "neither": "neither"}.get(s)


@pytest.fixture(scope="module")
def canon(spark, odd_dir):
    out = {}
    for r in sorted(tables.core_lexicon(spark, odd_dir).collect(), key=lambda r: r.position):
        out[r.term.lower()] = r.term
    return out


@pytest.fixture(scope="module")
def posts(odd_dir, canon):
    df = pd.read_parquet(f"{odd_dir}/posts.parquet").astype(object)
    df = df.where(pd.notna(df), None)
    df["match"] = [brute.match_keywords(t, canon) for t in df["text"]]
    df["flagged"] = [bool(m) for m in df["match"]]
    df["day"] = [brute.parse_day(v) for v in df["date"]]
    df["user"] = [u if u is not None else i for u, i in zip(df["username"], df["userid"])]
    df["cls"] = [_label(v) for v in df["label"]]
    return df


@pytest.fixture(scope="module")
def archive(odd_dir):
    df = pd.read_parquet(f"{odd_dir}/archive_tweets.parquet")
    return df


def _archive_day(v):
    if v is None:
        return None
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})[+-]\d{4}$", v)
    if m:
        try:
            dt.datetime(*map(int, m.groups()))
            return dt.date(*map(int, m.groups()[:3]))
        except ValueError:
            return None
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})$", v)
    if m:
        try:
            return dt.date(*map(int, m.groups()))
        except ValueError:
            return None
    m = re.match(r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{2}) \d{2}:\d{2}:\d{2} [+-]\d{4} (\d{4})$", v)
    if m:
        try:
            return dt.datetime.strptime(f"{m.group(3)} {m.group(1)} {m.group(2)}", "%Y %b %d").date()
        except ValueError:
            return None
    return None


def _normalized(archive):
    out = []
    for r in archive.itertuples():
        author = r.author
        tags = r.hashtags
        hashtags = " ".join("#" + t for t in tags) if tags is not None and len(tags) > 0 else None
        ann = r.annotation if isinstance(r.annotation, str) else None
        label = {"hateful": "hate", "offensive": "offensive", "neither": "neither"}.get(ann)
        rt = None if pd.isna(r.retweet_count) else int(r.retweet_count)
        out.append((str(r.tweet_id), None if author is None or pd.isna(author["id"]) else str(int(author["id"])),
                    None if author is None else author["screen_name"],
                    r.full_text if isinstance(r.full_text, str) else None, hashtags,
                    _archive_day(r.created_at if isinstance(r.created_at, str) else None), rt, label))
    return out


def _order(t):
    return tuple((v is not None, str(v) if v is not None else "") for v in t)


def test_normalize_posts(spark, odd_dir, archive):
    cols = ["id", "userid", "username", "text", "hashtags", "day", "retweet_count", "label"]
    got = sorted((tuple(r[c] for c in cols) for r in jobs.normalize_posts(spark, odd_dir).collect()), key=_order)
    assert got == sorted(_normalized(archive), key=_order)


def test_ingest_and_monthly_trend(spark, odd_dir, posts, archive, canon):
    merged = jobs.ingest_all_sources(spark, odd_dir)
    crawled = merged.filter("source = 'posts'").collect()
    assert len(crawled) == len(posts)
    expect = []
    for r in posts.itertuples():
        rt = _strip(r.retweet_count)
        expect.append((r.id, _strip(r.userid) or None, _strip(r.username) or None, r.text, r.hashtags,
                       r.day, int(rt) if rt and rt.isascii() and rt.isdigit() else None, r.cls, r.file_name))
    cols = ["id", "userid", "username", "text", "hashtags", "day", "retweet_count", "label", "file_name"]
    assert sorted((tuple(x[c] for c in cols) for x in crawled), key=_order) == sorted(expect, key=_order)
    assert merged.filter("source = 'archive'").count() == len(archive)

    months = collections.Counter()
    for r in posts.itertuples():
        if r.day is not None:
            months[("posts", r.day.strftime("%Y-%m"), "n")] += 1
            months[("posts", r.day.strftime("%Y-%m"), "f")] += r.flagged
    for n in _normalized(archive):
        if n[5] is not None:
            months[("archive", n[5].strftime("%Y-%m"), "n")] += 1
            months[("archive", n[5].strftime("%Y-%m"), "f")] += bool(brute.match_keywords(n[3], canon)) if n[3] else 0
    got = {(r.source, r.month): (r.posts, r.flagged) for r in jobs.monthly_trend_all_sources(spark, odd_dir).collect()}
    assert got == {(s, m): (months[(s, m, "n")], months[(s, m, "f")]) for s, m, k in months if k == "n"}


def test_label_agreement_and_precision(spark, odd_dir, posts):
    rows = posts[posts["text"].notna() & posts["cls"].notna()]
    agree = rows.groupby(["cls", "flagged"]).size().to_dict()
    got = {(r.label, r.flagged): r.n_posts for r in jobs.label_agreement(spark, odd_dir).collect()}
    assert got == agree
    lab, harm = collections.Counter(), collections.Counter()
    for m, c in zip(rows["match"], rows["cls"]):
        for k in set(m):
            lab[k] += 1
            harm[k] += c in ("hate", "offensive")
    got = {r.keyword: (r.labelled, r.harmful, r.precision) for r in jobs.term_label_precision(spark, odd_dir).collect()}
    assert got == {k: (lab[k], harm[k], harm[k] / lab[k]) for k in lab}


def test_user_flag_rate_and_flagged_rankings(spark, odd_dir, posts):
    users = posts[posts["user"].notna()]
    per = users.groupby("user").agg(n=("flagged", "size"), f=("flagged", "sum"))
    got = {r.username: (r.posts, r.flagged, r.rate) for r in jobs.user_flag_rate(spark, odd_dir).collect()}
    assert got == {u: (int(v.n), int(v.f), int(v.f) / int(v.n)) for u, v in per.iterrows()}
    flagged = users[users["flagged"] & users["date"].notna()]
    assert {(r.username, r.date): r["count"] for r in jobs.user_daily_flagged_counts(spark, odd_dir).collect()} == \
        flagged.groupby(["user", "date"]).size().to_dict()
    kept = flagged[[d is not None and START <= d <= END for d in flagged["day"]]]
    totals = kept.groupby("user").size().to_dict()
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:50]
    got = [(r.rank, r.username, r["count"]) for r in jobs.top_flagged_users(spark, odd_dir).orderBy("rank").collect()]
    assert got == [(i + 1, u, c) for i, (u, c) in enumerate(ranked)]


def test_user_weekly_flag_rate(spark, odd_dir, posts):
    expect = {}
    for r in posts.itertuples():
        if r.user is None or r.day is None:
            continue
        key = (r.user, r.day - dt.timedelta(days=r.day.weekday()))
        n, f = expect.get(key, (0, 0))
        expect[key] = (n + 1, f + bool(r.flagged))
    got = {(r.username, r.week): (r.posts, r.flagged, r.rate)
           for r in jobs.user_weekly_flag_rate(spark, odd_dir).collect()}
    assert got == {k: (n, f, f / n) for k, (n, f) in expect.items()}


def test_daily_flagged_reach(spark, odd_dir, posts):
    expect = {}
    for r in posts.itertuples():
        if not r.flagged or r.day is None or not START <= r.day <= END:
            continue
        n, s, c = expect.get(r.day, (0, 0, 0))
        rt = _strip(r.retweet_count)
        ok = rt is not None and rt != "" and all(ch in "0123456789" for ch in rt)
        expect[r.day] = (n + 1, s + (int(rt) if ok else 0), c + ok)
    got = {r.date: (r.flagged, r.retweets, r.counted_rows) for r in jobs.daily_flagged_reach(spark, odd_dir).collect()}
    assert got == expect


def _minus_months(d, k):
    y, m = divmod(d.year * 12 + d.month - 1 - k, 12)
    return dt.date(y, m + 1, min(d.day, calendar.monthrange(y, m + 1)[1]))


def test_trend_last_months(spark, odd_dir, posts):
    dated = posts[posts["day"].notna()]
    per = dated.groupby("day").agg(n=("flagged", "size"), f=("flagged", "sum"))
    as_of = max(per.index)
    expect = set()
    for w, lo in (("1m", _minus_months(as_of, 1)), ("6m", _minus_months(as_of, 6)), ("all", None)):
        for d, v in per.iterrows():
            if lo is None or lo <= d <= as_of:
                expect.add((w, d, int(v.n), int(v.f)))
    got = {(r.window, r.date, r.overallcount, r.hatecount) for r in jobs.trend_last_months(spark, odd_dir).collect()}
    assert got == expect


def test_run_counts(spark, odd_dir, posts):
    r = jobs.run_counts(spark, odd_dir).collect()[0]
    dated = posts[posts["date"].notna()]
    assert (r.input_rows, r.text_rows, r.flagged_rows, r.distinct_ids) == (
        len(posts), int(posts["text"].notna().sum()), int(posts["flagged"].sum()), posts["id"].nunique())
    assert r.dailytrend_rows == dated[dated["flagged"]]["date"].nunique()
    assert r.overall_rows == dated["date"].nunique()
    assert r.topuser_rows == len(dated[dated["user"].notna()].groupby(["user", "date"]))


def test_approx_distinct_users(spark, odd_dir, posts):
    rows = posts[posts["day"].notna() & posts["user"].notna()]
    exact = rows.groupby("day").agg(u=("user", "nunique"), n=("user", "size"))
    got = {r.date: (r.users_est, r.n_rows) for r in jobs.approx_daily_distinct_users(spark, odd_dir).collect()}
    assert set(got) == set(exact.index)
    for d, v in exact.iterrows():
        est, n = got[d]
        assert n == v.n and abs(est - v.u) <= 0.05 * v.u


def test_csv_export_matches_batch_rows(spark, small_dir):
    exported = jobs.sink_csv(spark, small_dir)
    batch = jobs.batch_moderation_run(spark, small_dir).drop("match")
    assert exported.count() == batch.count()
    assert exported.exceptAll(batch.na.replace("", None)).count() == 0
