"""Streaming jobs: results after a stop and restart equal one uninterrupted run and the batch rules."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from lexiscope.plans import tables
from lexiscope.streaming import jobs as J
from lexiscope.streaming.lines import HEADER_LINE, parse_lines, read_line_stream
from tests import brute


@pytest.fixture(scope="module")
def lines_pd(spark, small_dir):
    return tables.table(spark, small_dir, "post_lines").orderBy("line_no").collect()


def _write_parts(spark, rows, folder, parts):
    """Write the lines as numbered files, ``parts`` of them, in line order."""
    n = len(rows)
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(parts):
        chunk = rows[bounds[i]:bounds[i + 1]]
        spark.createDataFrame(chunk, "line_no bigint, arrived_at timestamp, value string") \
            .coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")


def _stage(spark, rows, folder, parts, upto):
    """Make the first ``upto`` of ``parts`` files visible in ``folder/in``, one file each."""
    os.makedirs(f"{folder}/in", exist_ok=True)
    for i in range(upto):
        target = f"{folder}/in/lines-{i:03d}.parquet"
        if not os.path.exists(target):
            (src,) = glob.glob(f"{folder}/all/part={i:03d}/part-*.parquet")
            shutil.copyfile(src, target)


def _fields(value):
    parts = value.split("\t")
    return [p if p != "" else None for p in parts]


def _valid(rows):
    out = []
    for r in rows:
        if r.value == HEADER_LINE:
            continue
        f = r.value.split("\t")
        if len(f) == 8:
            out.append((r, _fields(r.value)))
    return out


def test_parse_lines_batch(spark, small_dir, lines_pd):
    valid, quarantine = parse_lines(tables.table(spark, small_dir, "post_lines"))
    got = {r.line_no: list(r)[2:] for r in valid.collect()}
    expect = {r.line_no: f for r, f in _valid(lines_pd)}
    assert got == expect
    bad = {r.line_no for r in quarantine.collect()}
    assert bad == {r.line_no for r in lines_pd if r.value != HEADER_LINE and len(r.value.split("\t")) != 8}


def test_made_up_lines(spark):
    # Made-up lines for the test: a header, short, long, blank and empty-field lines.
    rows = [
        (1, dt.datetime(2016, 6, 1), HEADER_LINE),
        (2, dt.datetime(2016, 6, 1), "1\t2\tu\thi there\t\t2016-06-01\t3\t0"),
        (3, dt.datetime(2016, 6, 1), "1\t2\tu\thi\t2016-06-01\t3\t0"),
        (4, dt.datetime(2016, 6, 1), "1\t2\tu\thi\t\t2016-06-01\t3\t0\textra"),
        (5, dt.datetime(2016, 6, 1), ""),
        (6, dt.datetime(2016, 6, 1), "\t\t\t\t\t\t\t"),
    ]
    df = spark.createDataFrame(rows, "line_no bigint, arrived_at timestamp, value string")
    valid, quarantine = parse_lines(df)
    v = {r.line_no: list(r)[2:] for r in valid.collect()}
    assert v == {2: ["1", "2", "u", "hi there", None, "2016-06-01", "3", "0"], 6: [None] * 8}
    assert sorted(r.line_no for r in quarantine.collect()) == [3, 4, 5]


def _run_daily(spark, src, lex, out, files_per_batch=None):
    counts = J.daily_trend_counts(read_line_stream(spark, src, files_per_batch), lex)
    J.run_to_end(J.update_counts(counts, f"{out}/counts", f"{out}/_checkpoint", "daily_trend_test", ["date"]))
    return {r.date: (r.overallcount, r.hatecount)
            for r in J.current_counts(spark, f"{out}/counts", ["date"], ["overallcount", "hatecount"]).collect()}


@pytest.mark.parametrize("batches_per_snapshot", [50, 2])
def test_daily_trend_stream_survives_restart(spark, small_dir, lines_pd, tmp_path, monkeypatch, batches_per_snapshot):
    monkeypatch.setattr(J, "BATCHES_PER_SNAPSHOT", batches_per_snapshot)
    lex = tables.core_lexicon(spark, small_dir)
    folder = str(tmp_path)
    _write_parts(spark, lines_pd, f"{folder}/all", 4)
    # First run sees two files, then stops; the restart sees all four.
    _stage(spark, lines_pd, folder, 4, 2)
    first = _run_daily(spark, f"{folder}/in", lex, f"{folder}/out", files_per_batch=1)
    _stage(spark, lines_pd, folder, 4, 4)
    restarted = _run_daily(spark, f"{folder}/in", lex, f"{folder}/out", files_per_batch=1)
    once = _run_daily(spark, f"{folder}/in", lex, f"{folder}/once")
    assert restarted == once and first != once

    canon = {}
    for r in sorted(lex.collect(), key=lambda r: r.position):
        canon[r.term.lower()] = r.term
    expect = {}
    for _, f in _valid(lines_pd):
        day = brute.parse_day(f[5])
        if day is None:
            continue
        n, h = expect.get(day, (0, 0))
        expect[day] = (n + 1, h + bool(brute.match_keywords(f[3], canon)))
    assert once == expect


def test_flagged_stream_restart_keeps_rows_once(spark, small_dir, lines_pd, tmp_path):
    lex = tables.core_lexicon(spark, small_dir)
    folder = str(tmp_path)
    _write_parts(spark, lines_pd, f"{folder}/all", 3)
    _stage(spark, lines_pd, folder, 3, 1)
    J.run_to_end(*J.flagged_stream(read_line_stream(spark, f"{folder}/in"), lex, f"{folder}/out",
                                  f"{folder}/out/_checkpoint"))
    _stage(spark, lines_pd, folder, 3, 3)
    J.run_to_end(*J.flagged_stream(read_line_stream(spark, f"{folder}/in"), lex, f"{folder}/out",
                                  f"{folder}/out/_checkpoint"))
    got = spark.read.parquet(f"{folder}/out/flagged")
    ids = [r.line_no for r in got.collect()]
    assert len(ids) == len(set(ids)) > 0
    batch_valid = parse_lines(tables.table(spark, small_dir, "post_lines"))[0]
    from lexiscope.operators.matching import match_keywords
    expect = match_keywords(batch_valid, lex).filter("n_matches > 0")
    assert sorted(ids) == sorted(r.line_no for r in expect.collect())


def test_keyword_and_user_streams_match_batch(spark, small_dir, tmp_path):
    from lexiscope.plans import streams
    lex = tables.core_lexicon(spark, small_dir)
    valid = parse_lines(tables.table(spark, small_dir, "post_lines"))[0]
    from lexiscope.operators.matching import match_keywords
    occ = match_keywords(valid, lex).select("line_no", F.explode("match").alias("keyword"))
    expect = {r.keyword: (r.o, r.n) for r in occ.groupBy("keyword").agg(
        F.count("*").alias("o"), F.count_distinct("line_no").alias("n")).collect()}
    got = {r.keyword: (r.occurrences, r.n_lines)
           for r in streams.stream_keyword_counts(spark, small_dir).collect()}
    assert got == expect
    users = {(r.username, r.date): r["count"] for r in streams.stream_user_daily_counts(spark, small_dir).collect()}
    exp_users = {}
    for r in valid.collect():
        u = r.username if r.username is not None else r.userid
        if u is not None and r.date is not None:
            exp_users[(u, r.date)] = exp_users.get((u, r.date), 0) + 1
    assert users == exp_users


def test_jobs_continue_in_their_folder(spark, small_dir, tmp_path, lines_pd):
    from lexiscope.plans import streams
    half = len(lines_pd) // 2
    schema = "line_no bigint, arrived_at timestamp, value string"
    tables.table(spark, small_dir, "lexicon_lines").write.parquet(f"{tmp_path}/lexicon_lines.parquet")
    for chunk in (lines_pd[:half], lines_pd[half:]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/post_lines.parquet")
        parsed = streams.stream_parse_lines(spark, str(tmp_path), f"{tmp_path}/parsed")
        trend = streams.stream_daily_trend(spark, str(tmp_path), f"{tmp_path}/trend")
    assert sorted(r.line_no for r in parsed.collect()) == sorted(r.line_no for r, _ in _valid(lines_pd))
    assert spark.read.parquet(f"{tmp_path}/trend/counts").select("batch_id").distinct().count() > 1
    once = streams.stream_daily_trend(spark, small_dir)
    assert trend.exceptAll(once).count() == 0 and once.exceptAll(trend).count() == 0


def test_windowed_days_are_final(spark, small_dir):
    from lexiscope.plans import streams
    final = {r.date: (r.flagged, r.lines) for r in streams.stream_windowed_daily_flagged(spark, small_dir).collect()}
    lines = tables.table(spark, small_dir, "post_lines")
    counted = parse_lines(lines)[0].filter(J.day_problem().isNull())
    full = {}
    for r in counted.select("date").collect():
        full[brute.parse_day(r.date)] = full.get(brute.parse_day(r.date), 0) + 1
    settled = {d: n for d, n in full.items() if d < max(full) - dt.timedelta(days=J.MOST_LATE_DAYS + 2)}
    assert {d: n for d, (_, n) in final.items()} == settled and any(f for f, _ in final.values())


def test_one_far_future_date_loses_no_day(spark, tmp_path):
    # Made-up lines: one a day for a year, and one whose year is mistyped.
    def line(number, arrival, day):
        value = "\t".join([str(number), "1", "ann", "a clown", "", day, "0", ""])
        return number, dt.datetime.combine(arrival, dt.time(12), dt.timezone.utc), value

    days = [dt.date(2016, 1, 1) + dt.timedelta(days=i) for i in range(366)]
    lexicon = spark.createDataFrame([("clown", 1)], "term string, position bigint")
    for part, chunk in enumerate((days[:120], days[120:240], days[240:])):
        rows = [line(d.toordinal(), d, d.isoformat()) for d in chunk]
        rows += [line(1, chunk[-1], "2099-06-01"), line(2, chunk[-1], "2015-01-01")] if part == 0 else []
        spark.createDataFrame(rows, "line_no bigint, arrived_at timestamp, value string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")
        stream = spark.readStream.schema("line_no bigint, arrived_at timestamp, value string").parquet(f"{tmp_path}/lines")
        J.run_to_end(J.append_rows(J.windowed_daily_flagged(stream, lexicon), f"{tmp_path}/days", f"{tmp_path}/c1", f"days{part}"))
        J.run_to_end(J.append_rows(J.lines_set_aside(stream), f"{tmp_path}/aside", f"{tmp_path}/c2", f"aside{part}"))
    final = [tuple(r) for r in spark.read.parquet(f"{tmp_path}/days").orderBy("date").collect()]
    assert final == [(d, 1, 1) for d in days[:len(final)]] and len(final) >= 366 - 33
    aside = {(r.line_no, r.reason) for r in spark.read.parquet(f"{tmp_path}/aside").collect()}
    assert aside == {(1, "ahead"), (2, "late")}


def test_late_lines_report(spark, small_dir, lines_pd):
    got = {r.arrival_day: (r.lines, r.late, r.undated)
           for r in J.late_lines_report(tables.table(spark, small_dir, "post_lines")).collect()}
    expect = {}
    for r, f in _valid(lines_pd):
        arrival = dt.datetime.fromtimestamp(r.arrived_at.timestamp(), dt.timezone.utc).date()
        day = brute.parse_day(f[5])
        n, late, und = expect.get(arrival, (0, 0, 0))
        expect[arrival] = (n + 1, late + (day is not None and day < arrival - dt.timedelta(days=1)),
                           und + (day is None))
    assert got == expect


def test_repeat_offenders_are_reported_once(spark, tmp_path):
    # Made-up lines: ann's second post is delivered twice, bob stays at two, and line 5 has no user.
    def line(number, post, user, text="a clown"):
        return number, dt.datetime(2016, 6, 1, 12, number, tzinfo=dt.timezone.utc), "\t".join([post, "", user, text, "", "2016-06-01", "0", ""])

    parts = [[line(1, "p1", "ann"), line(2, "p2", "ann"), line(3, "p2", "ann"), line(4, "q1", "bob"), line(5, "r1", "")],
             [line(6, "p2", "ann"), line(7, "p3", "ann", "hello"), line(9, "p5", "ann"), line(8, "p4", "ann")],
             [line(10, "p6", "ann"), line(11, "q2", "bob"), line(12, "q1", "bob"), line(13, "s3", "cat"), line(14, "s4", "cat"),
              line(15, "s5", "cat"), line(16, "s6", "cat")]]
    lexicon = spark.createDataFrame([("clown", 1)], "term string, position bigint")

    def run(name):
        stream = read_line_stream(spark, f"{tmp_path}/lines")
        J.run_to_end(J.append_rows(J.repeat_offenders(stream, lexicon), f"{tmp_path}/{name}", f"{tmp_path}/{name}-checkpoint", name))
        found = spark.read.parquet(f"{tmp_path}/{name}").orderBy("username")
        return [tuple(r) for r in found.select("username", "line_no", F.minute("arrived_at"), "ids").collect()]

    for part in parts:
        spark.createDataFrame(part, "line_no bigint, arrived_at timestamp, value string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/lines")
        restarted = run("restarted")
    assert restarted == run("once") == [("ann", 8, 8, ["p1", "p2", "p4"]), ("cat", 15, 15, ["s3", "s4", "s5"])]


def test_repeat_offenders_of_the_line_table(spark, small_dir, lines_pd, tmp_path):
    from lexiscope.plans import streams
    # A short made-up lexicon of very common words, so that many users are flagged.
    words = [r.word for r in tables.posts(spark, small_dir).select(F.explode(F.split("text", " ")).alias("word"))
             .filter("word rlike '^[a-z]{2,}$'").groupBy("word").count().orderBy(F.desc("count"), "word").limit(3).collect()]
    spark.createDataFrame([("core", i, w, None) for i, w in enumerate(words)], "lexicon string, position bigint, line string, tag string") \
        .write.parquet(f"{tmp_path}/lexicon_lines.parquet")
    tables.table(spark, small_dir, "post_lines").write.parquet(f"{tmp_path}/post_lines.parquet")
    seen, expect = {}, {}
    for r, f in _valid(lines_pd):
        user = f[2] if f[2] is not None else f[1]
        if user is None or f[0] is None or not brute.match_keywords(f[3], {w: w for w in words}):
            continue
        ids = seen.setdefault(user, [])
        if f[0] not in ids:
            ids.append(f[0])
            if len(ids) == 3:
                expect[user] = (r.line_no, r.arrived_at, list(ids))
    got = {r.username: tuple(r)[1:] for r in streams.stream_repeat_offenders(spark, str(tmp_path)).collect()}
    assert got == expect and len(expect) > 1
