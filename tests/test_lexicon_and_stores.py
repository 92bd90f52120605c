"""Lexicon preparation and stored count tables against plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import regex

from lexiscope.operators import lexicon as L
from lexiscope.operators import stores as S
from lexiscope.plans import jobs, tables
from tests import brute

_WS = regex.compile(r"^\s+|\s+$")


def _strip(s):
    return _WS.sub("", s)


def _lines(odd_dir, name):
    df = pd.read_parquet(f"{odd_dir}/lexicon_lines.parquet").drop_duplicates(["lexicon", "position"])
    return df[df.lexicon == name].sort_values("position")


def test_lexicon_canonical(spark, odd_dir):
    core = _lines(odd_dir, "core")
    expect = {}
    for r in core.itertuples():
        t = _strip(r.line)
        if not t:
            continue
        k = t.lower()
        first, _, _, n = expect.get(k, (r.position, None, None, 0))
        expect[k] = (first, r.position, t, n + 1)
    got = {r.term_key: (r.first_position, r.last_position, r.term, r.n_lines)
           for r in jobs.lexicon_canonical(spark, odd_dir).collect()}
    assert got == expect


def test_lexicon_union_and_prepare(spark, odd_dir):
    seq = []
    for name in ("core", "annex"):
        for r in _lines(odd_dir, name).itertuples():
            seq.append((name, _strip(r.line), r.tag))
    abusive = [r.term for r in jobs.lexicon_abusive_terms(spark, odd_dir).orderBy("position").collect()]

    def fold(items):
        first, last, lists = {}, {}, {}
        for i, (name, t, tag) in enumerate(items):
            if not t:
                continue
            k = t.lower()
            first.setdefault(k, i)
            last[k] = (t, tag)
            lists.setdefault(k, set()).add(name)
        order = sorted(first, key=first.get)
        return [(i + 1, last[k][0], last[k][1], sorted(lists[k])) for i, k in enumerate(order)]

    union = [(r.position, r.term, sorted(r.lexicons)) for r in jobs.lexicon_union(spark, odd_dir).orderBy("position").collect()]
    assert union == [(p, t, ls) for p, t, _, ls in fold(seq)]
    prepared = [(r.position, r.term, r.tag) for r in jobs.lexicon_prepare(spark, odd_dir).orderBy("position").collect()]
    both = fold(seq + [("annotated", t, None) for t in abusive])
    assert prepared == [(p, t, tag) for p, t, tag, _ in both]


def test_annotated_lines(spark, odd_dir):
    df = pd.read_parquet(f"{odd_dir}/annotated_terms.parquet")
    expect = {}
    for r in df.itertuples():
        s = _strip(r.line)
        parts = s.split("\t")
        if len(parts) != 2 or "_" not in parts[0]:
            continue
        term, _, pos = parts[0].rpartition("_")
        if pos in ("noun", "verb", "adj") and term and parts[1].upper() in ("TRUE", "FALSE"):
            expect[r.position] = (term, pos, parts[1].upper() == "TRUE")
    good, bad = L.parse_annotated(tables.table(spark, odd_dir, "annotated_terms"))
    assert {r.position: (r.term, r.pos, r.abusive) for r in good.collect()} == expect
    assert {r.position for r in bad.collect()} == set(df.position) - set(expect)


def test_nested_terms(spark, odd_dir):
    canon = {r.term_key: r.term for r in jobs.lexicon_canonical(spark, odd_dir).collect()}
    expect = set()
    for ko, to in canon.items():
        for ki, ti in canon.items():
            if ki != ko and brute_occurs(ki, ko):
                expect.add((to, ti))
    got = {(r.term, r.inner_term) for r in jobs.nested_terms(spark, odd_dir).collect()}
    assert got == expect


def brute_occurs(inner, outer):
    for i in range(len(outer) - len(inner) + 1):
        if outer.startswith(inner, i):
            e = i + len(inner)
            if (i == 0 or not brute.is_ascii_word(outer[i - 1])) and (
                    e == len(outer) or not brute.is_ascii_word(outer[e])):
                return True
    return False


def _current(df, keys):
    df = df.sort_values(["written_at", "run_id"])
    return df.groupby(keys, as_index=False).last()


def test_current_trend_store_and_report(spark, odd_dir):
    store = pd.read_parquet(f"{odd_dir}/trend_store.parquet")
    cur = _current(store, ["series", "date"])
    got = {(r.series, r.date): (r["count"], r.run_id) for r in jobs.current_trend_store(spark, odd_dir).collect()}
    assert got == {(r.series, r.date): (r.count, r.run_id) for r in cur.itertuples()}
    cur["day"] = [brute.parse_day(d) for d in cur["date"]]
    cur = cur[[d is not None and dt.date(2016, 6, 1) <= d <= dt.date(2017, 6, 1) for d in cur["day"]]]
    overall = cur[cur.series == "overalldailytrend"].groupby("day")["count"].sum()
    hate = cur[cur.series == "dailytrend"].groupby("day")["count"].sum()
    expect = [(d, int(n), int(hate.get(d, 0))) for d, n in sorted(overall.items())]
    got = [(r.date, r.overallcount, r.hatecount) for r in jobs.daily_trend_report(spark, odd_dir).collect()]
    assert got == expect


def test_top_users_report(spark, odd_dir):
    store = pd.read_parquet(f"{odd_dir}/user_day_store.parquet")
    cur = _current(store, ["username", "date"])
    cur["day"] = [brute.parse_day(d) for d in cur["date"]]
    cur = cur[[d is not None and dt.date(2016, 6, 1) <= d <= dt.date(2017, 6, 1) for d in cur["day"]]]
    totals = cur.groupby("username")["count"].sum()
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:50]
    got = [(r.rank, r.username, r.total) for r in jobs.top_users_report(spark, odd_dir).collect()]
    assert got == [(i + 1, u, int(c)) for i, (u, c) in enumerate(ranked)]


def test_upsert_is_idempotent(spark, odd_dir):
    old = S.current_trend_store(tables.table(spark, odd_dir, "trend_store"))
    new = spark.createDataFrame([("dailytrend", "2016-06-01", 5), ("dailytrend", "1999-01-01", 2)],
                                "series string, date string, count bigint")
    once = S.upsert_counts(old, new, ["series", "date"])
    again = S.upsert_counts(once.withColumnRenamed("from_run", "run_id"), new, ["series", "date"])
    a = {(r.series, r.date): r["count"] for r in once.collect()}
    b = {(r.series, r.date): r["count"] for r in again.collect()}
    assert a == b and a[("dailytrend", "1999-01-01")] == 2 and a[("dailytrend", "2016-06-01")] == 5
    assert len(a) == old.count() + (0 if old.filter("date = '2016-06-01' and series = 'dailytrend'").count() else 1) + 1
