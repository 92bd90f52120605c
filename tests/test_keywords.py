"""Keyword statistics and the keyword index against plain-Python counts over brute-force matches."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import re

import pandas as pd
import pytest

from lexiscope.plans import jobs, tables
from tests import brute


def _canon(spark, tables_dir):
    """Lower-cased term to the spelling of its last line."""
    canon = {}
    for r in sorted(tables.core_lexicon(spark, tables_dir).collect(), key=lambda r: r.position):
        canon[r.term.lower()] = r.term
    return canon


@pytest.fixture(scope="module")
def matched(spark, odd_dir):
    canon = _canon(spark, odd_dir)
    df = pd.read_parquet(f"{odd_dir}/posts.parquet").astype(object)
    df = df.where(pd.notna(df), None)
    df = df[df["text"].notna()].copy()
    df["match"] = [brute.match_keywords(t, canon) for t in df["text"]]
    return df


def test_keyword_frequency(spark, odd_dir, matched):
    occ, posts = collections.Counter(), collections.defaultdict(set)
    for i, m in zip(matched["id"], matched["match"]):
        for k in m:
            occ[k] += 1
            posts[k].add(i)
    got = {r.keyword: (r.occurrences, r.n_posts) for r in jobs.keyword_frequency(spark, odd_dir).collect()}
    assert got == {k: (occ[k], len(posts[k])) for k in occ}


def test_keyword_daily_counts(spark, odd_dir, matched):
    occ, posts = collections.Counter(), collections.defaultdict(set)
    for i, d, m in zip(matched["id"], matched["date"], matched["match"]):
        day = brute.parse_day(d)
        if day is None:
            continue
        for k in m:
            occ[(k, day)] += 1
            posts[(k, day)].add(i)
    got = {(r.keyword, r.day): (r.occurrences, r.n_posts) for r in jobs.keyword_daily_counts(spark, odd_dir).collect()}
    assert got == {k: (occ[k], len(posts[k])) for k in occ}


def test_keyword_cooccurrence(spark, odd_dir, matched):
    pairs = collections.Counter()
    for m in matched["match"]:
        for a, b in itertools.combinations(sorted(set(m)), 2):
            pairs[(a, b)] += 1
    got = {(r.keyword_a, r.keyword_b): r.n_posts for r in jobs.keyword_cooccurrence(spark, odd_dir).collect()}
    assert got == dict(pairs)


def test_unmatched_terms(spark, odd_dir, matched):
    used = {k for m in matched["match"] for k in m}
    canon = {r.term: r.first_position for r in jobs.lexicon_canonical(spark, odd_dir).collect()}
    got = {r.term: r.first_position for r in jobs.unmatched_terms(spark, odd_dir).collect()}
    assert got == {t: p for t, p in canon.items() if t not in used}


_OFFSET = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})[+-]\d{4}$", re.ASCII)


def _month(v):
    m = _OFFSET.match(v or "")
    if not m or v.endswith("\n"):
        return None
    try:
        dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None
    return v[:7]


def test_month_bucket(spark, odd_dir):
    arch = pd.read_parquet(f"{odd_dir}/archive_tweets.parquet")
    counts = arch["created_at"].value_counts(dropna=False)
    got = {r.created_at: (r.month, r.n_rows) for r in jobs.month_bucket(spark, odd_dir).collect()}
    assert got == {(None if pd.isna(v) else v): (_month(None if pd.isna(v) else v), n) for v, n in counts.items()}


def test_keyword_index_and_reports(spark, odd_dir):
    canon = _canon(spark, odd_dir)
    lex = sorted(tables.core_lexicon(spark, odd_dir, with_tag=True).collect(), key=lambda r: r.position)
    tag_of = {}
    for r in lex:
        tag_of[r.term.lower()] = r.tag
    arch = pd.read_parquet(f"{odd_dir}/archive_tweets.parquet").astype(object)
    arch = arch.where(pd.notna(arch), None)
    dates = collections.defaultdict(list)
    for text, created in zip(arch["full_text"], arch["created_at"]):
        if created is None or text is None:
            continue
        for k in brute.match_keywords(text, canon):
            dates[k].append(created)
    index = {r.keyword: (r.tag, list(r.dates)) for r in jobs.keyword_index(spark, odd_dir).collect()}
    assert index == {k: (tag_of[k.lower()], sorted(v)) for k, v in dates.items()}
    monthly = collections.Counter()
    for k, v in dates.items():
        for c in v:
            if _month(c):
                monthly[(tag_of[k.lower()], k, _month(c))] += 1
    for name in ("keyword_monthly_counts", "keyword_trend_report"):
        rows = getattr(jobs, name)(spark, odd_dir).collect()
        assert {(r.tag, r.keyword, r.month): r.occurrences for r in rows} == dict(monthly)
    by_tag = collections.defaultdict(set)
    for k in dates:
        if tag_of[k.lower()] is not None:
            by_tag[tag_of[k.lower()]].add(k)
    got = {r.tag: (list(r.keywords), r.n_keywords) for r in jobs.keywords_by_tag(spark, odd_dir).collect()}
    assert got == {t: (sorted(ks), len(ks)) for t, ks in by_tag.items()}
    assert {r.tag for r in jobs.distinct_tags(spark, odd_dir).collect()} == set(by_tag)


def _ranked(counts, n):
    best = sorted(counts.items(), key=lambda kn: (-kn[1], kn[0]))[:n]
    return [(i + 1, k, c) for i, (k, c) in enumerate(best)]


def test_top_keywords(spark, odd_dir, matched):
    every = collections.Counter(k for m in matched["match"] for k in m)
    got = jobs.approx_top_keywords(spark, odd_dir).orderBy("rank").collect()
    assert [tuple(r) for r in got] == _ranked(every, 20)
    as_of = max(filter(None, map(brute.parse_day, pd.read_parquet(f"{odd_dir}/posts.parquet")["date"].dropna())))
    days = [brute.parse_day(d) for d in matched["date"]]
    week = collections.Counter(k for d, m in zip(days, matched["match"], strict=True) for k in m
                               if d is not None and as_of - dt.timedelta(days=6) <= d <= as_of)
    got = jobs.top_keywords_last_week(spark, odd_dir).orderBy("rank").collect()
    assert [tuple(r) for r in got] == _ranked(week, 10)


def test_keyword_dates(spark, odd_dir):
    index = [r for r in jobs.keyword_index(spark, odd_dir).collect() if r.tag == "hate"]
    best = min(index, key=lambda r: (-len(r.dates), r.keyword))
    got = [tuple(r) for r in jobs.keyword_dates(spark, odd_dir).collect()]
    assert got == [("hate", best.keyword, m) for m in sorted(filter(None, map(_month, best.dates)))]


def test_keyword_first_seen(spark, odd_dir, matched):
    per_day = collections.Counter()
    for d, m in zip(matched["date"], matched["match"]):
        day = brute.parse_day(d)
        if day is not None:
            for k in m:
                per_day[(k, day)] += 1
    expect = {}
    for k in {k for k, _ in per_day}:
        days = sorted((d, n) for (kk, d), n in per_day.items() if kk == k)
        peak = min(days, key=lambda dn: (-dn[1], dn[0]))
        expect[k] = (days[0][0], days[-1][0], peak[0], peak[1], sum(n for _, n in days), len(days))
    got = {r.keyword: (r.first_day, r.last_day, r.peak_day, r.peak_occurrences, r.occurrences, r.active_days)
           for r in jobs.keyword_first_seen(spark, odd_dir).collect()}
    assert got == expect


def test_flagged_hashtags(spark, odd_dir, matched):
    import regex
    df = pd.read_parquet(f"{odd_dir}/posts.parquet").astype(object)
    df = df.where(pd.notna(df), None)
    canon = _canon(spark, odd_dir)
    posts, flagged = collections.Counter(), collections.Counter()
    for tags, text in zip(df["hashtags"], df["text"]):
        if tags is None:
            continue
        hit = bool(brute.match_keywords(text, canon)) if text is not None else False
        for t in set(regex.findall(r"[\p{L}\p{M}\p{N}_]+", tags.lower())):
            posts[t] += 1
            flagged[t] += hit
    got = {r.hashtag: (r.posts, r.flagged) for r in jobs.flagged_hashtags(spark, odd_dir).collect()}
    assert got == {t: (posts[t], flagged[t]) for t in posts}
    assert jobs.flagged_hashtags(spark, odd_dir).filter("flagged > 0").count() > 0
