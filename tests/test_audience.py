"""Returning users and targets of flagged posts against plain counts."""

from __future__ import annotations

import collections
import datetime as dt
import itertools

import pytest
import regex
from lexiscope.operators.posts import posts_in_date_range
from lexiscope.plans import jobs, tables
from tests import brute

WORD = r"[\p{L}\p{M}\p{Nd}_]"


def test_returning_users(spark, odd_dir):
    months = collections.defaultdict(set)
    for r in tables.posts(spark, odd_dir).collect():
        day, user = brute.parse_day(r.date), r.username if r.username is not None else r.userid
        if day and user is not None:
            months[f"{day:%Y-%m}"].add(user)
    found = {(r.month, r.later_month): (r.users, r.returned) for r in jobs.returning_users(spark, odd_dir).collect()}
    assert found.keys() == set(itertools.combinations(sorted(months), 2)) and found
    # So few users are counted exactly.
    assert found == {(a, b): (len(months[a]), len(months[a] & months[b])) for a, b in found}


def plain_targets(rows):
    """``rows`` are (account, day, text) of flagged posts."""
    mentions = collections.defaultdict(list)
    for account, day, text in rows:
        repeated = regex.match(rf"\s*RT\s+@{WORD}+", text)
        rest = range(repeated.end() if repeated else 0, len(text))
        for handle in {m[1].lower() for m in regex.finditer(rf"(?<!{WORD})@({WORD}+)", text) if m.start() in rest}:
            mentions[handle].append((account, day))
    found = set()
    for handle, posts in mentions.items():
        days = {day + dt.timedelta(i) for _, day in posts if day for i in range(7)}
        peaks = [(-len({a for a, d in posts if d and end - dt.timedelta(6) <= d <= end}), end) for end in days]
        most, end = min(peaks, default=(0, None))
        found.add((handle, len(posts), len({a for a, _ in posts}), -most, end))
    return found


@pytest.mark.parametrize("most_spellings", [50_000, 1])
def test_posts_in_range_are_never_shuffled(spark, odd_dir, monkeypatch, most_spellings):
    monkeypatch.setattr("lexiscope.operators.posts.MOST_DATE_SPELLINGS", most_spellings)
    posts = tables.posts(spark, odd_dir)
    found = posts_in_date_range(posts)
    in_range = [r for r in posts.collect() if (day := brute.parse_day(r.date)) and dt.date(2016, 6, 1) <= day <= dt.date(2017, 6, 1)]
    assert sorted(map(str, found.drop("day").collect())) == sorted(map(str, in_range))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
