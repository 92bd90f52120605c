"""Quality, URL verdicts, source mixing and vector search on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lexiscope.llm.exact_search import exact_top_k
from lexiscope.llm.mixing import BLOCK_WORDS, block_quotas, mix_sources, mixed_documents
from lexiscope.llm.neighbours import nearest_neighbours
from lexiscope.llm.quality import fit_quality, score_quality
from lexiscope.llm.url_reputation import RULES, judge_urls


def test_quality_separates_unseen_texts(spark):
    chance = random.Random(2)
    words = [f"{a}{b}" for a in ("ta", "lo", "mi", "re") for b in ("n", "sh", "ver", "d", "st")]

    def text(good):
        chosen = chance.choices(words, k=chance.randint(5, 60))
        return " ".join(chosen) + "." if good else " ".join(w.upper() + chance.choice(["!!", "$$$"]) for w in chosen)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    model = fit_quality(spark.createDataFrame(rows[:400], "doc_id bigint, text string, label int"))
    odd = [(1000, None, 0), (1001, "", 0), (1002, "lo " * 50_000, 0)]
    scores = {r.doc_id: r.score for r in score_quality(spark.createDataFrame(rows[400:] + odd, "doc_id bigint, text string, score int"), model).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(y) for i, _, y in rows[400:]]) > 0.97
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001]
    none = fit_quality(spark.createDataFrame([], "doc_id bigint, text string, label int"))
    assert none is None and score_quality(spark.createDataFrame(odd, "doc_id bigint, text string, x int"), none).first().score == 0.5


def test_quality_learns_words_from_unlabelled_texts(spark):
    chance = random.Random(6)
    good, bad, like_good, like_bad = ([f"{a}{i}" for i in range(12)] for a in ("good", "bad", "fine", "poor"))

    def texts(words, count):
        return [" ".join(chance.choices(words, k=30)) for _ in range(count)]

    labelled = [(t, 1) for t in texts(good, 150)] + [(t, 0) for t in texts(bad, 150)]
    unlabelled = texts(good + like_good, 300) + texts(bad + like_bad, 300)
    model = fit_quality(spark.createDataFrame(labelled, "text string, label int"),
                        spark.createDataFrame([(t,) for t in unlabelled + [t for t, _ in labelled] + [None]], "text string"))
    unseen = list(enumerate(texts(like_good, 40) + texts(like_bad, 40)))
    scores = {r.doc_id: r.score for r in score_quality(spark.createDataFrame(unseen, "doc_id bigint, text string"), model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i < 40) for i in scores]) > 0.95


def test_url_verdicts(spark):
    urls = ["http://A.example.net/en/x?q", "http://example.net/de/", "http://net", "https://b.org/fr/#x", "b.org/fr/", None,
            "x://y.example.com/de/://z", "http://notnet/", "http://example.com.evil/de/"]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(
        spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, host string"), RULES).collect()}
    assert found[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[1] == ("example.net", "/de/", "net/", "block")
    assert found[3] == ("b.org", "/fr/", "org/fr/", "allow")
    assert found[6] == ("y.example.com", "/de/://z", "example.com/de/", "block")
    assert [found[i][:3] for i in (2, 4, 5, 7, 8)] == [
        ("net", "", None), ("", "", None), ("", "", None), ("notnet", "/", None), ("example.com.evil", "/de/", None)]
    assert all(v[3] in ("allow", "block") for v in found.values())


def test_mix_meets_targets(spark):
    chance = random.Random(4)
    rows = [(i, chance.choice(["a", "b", "c", "Z", None]), "w " * chance.randint(0, 90)) for i in range(1500)] + [(-1, "tiny", "one"), (-2, "empty", None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, source string, text string").selectExpr("*", "0L n_chars")
    mix = mix_sources(documents).collect()
    taken, targets = {}, {r.source: (r.target, r.source_size) for r in mix}
    for r in mix:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert all(abs(taken[s] - t) <= 9 and t <= 2 * n for s, (t, n) in targets.items())
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * sum(n for _, n in targets.values())) < 1e-6
    assert sorted(mix, key=str) == sorted(mix_sources(documents).collect(), key=str)
    whole = mix_sources(documents, whole_documents=True)
    copies = Counter(r.doc_id for r in mixed_documents(documents, whole).collect())
    assert {r.doc_id: r.taken for r in whole.collect() if r.taken} == {i: copies[i] * len(t.split()) for i, _, t in rows if t and copies[i]}
    for source, (target, _) in targets.items():
        assert abs(sum(copies[i] * len(t.split()) for i, s, t in rows if t and s == source) - target) <= 9 + 45


def test_blocks_go_to_the_highest_quotients(spark):
    chance = random.Random(8)
    shards = [[chance.choice([0.0, 3.0, 50.0, chance.uniform(0, 900)]) for _ in range(chance.randint(1, 9))] for _ in range(60)]
    rows = [(shard, place, wanted) for shard, sources in enumerate(shards) for place, wanted in enumerate(sources)]
    found = {(r.shard, r.place): r.blocks for r in block_quotas(spark.createDataFrame(rows, "shard bigint, place int, wanted double")).collect()}
    for shard, sources in enumerate(shards):
        won = [0] * len(sources)
        for _ in range(int(sum(sources) / BLOCK_WORDS + 0.5)):
            won[max(range(len(sources)), key=lambda s: (sources[s] / (2 * won[s] + 1), -s))] += 1
        assert [found[shard, place] for place in range(len(sources))] == won


def test_mix_meets_targets_over_many_shards(spark):
    documents = spark.range(30_000).selectExpr(
        "id doc_id", "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 2 = 0 THEN 'b' ELSE 'c' || id % 4 END source", "repeat('w ', int(id * 7919 % 60)) text")
    for r in mix_sources(documents).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 0.002 * r.target


def odd_vectors(spark, count):
    points = np.random.default_rng(0).normal(size=(count, 8)).round(2)
    points[10:14] = points[10]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9001, [float("nan")] * 8), (9002, [None] + [1.0] * 7), (9003, [1.0]), (9004, [0.0] * 8), rows[5]]
    return points, spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")


def test_exact_search(spark):
    points, vectors = odd_vectors(spark, 300)
    whole = np.floor(np.vstack([points, np.zeros(8)]).astype(np.float32).astype(float) * 1024).astype(int)
    ids = np.r_[np.arange(300), 9004]
    expected = set()
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:7]
        expected |= {(q, rank + 1, ids[i], scores[i]) for rank, i in enumerate(best)}
    assert {tuple(r) for r in exact_top_k(vectors, vectors.filter("vec_id < 300 and vec_id % 10 = 0"), 7).collect()} == expected
    assert exact_top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_neighbours(spark):
    points, vectors = odd_vectors(spark, 400)
    unit = points.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    queries = vectors.filter("vec_id % 10 = 0")

    def expected(q):
        scores = np.round(unit @ unit[q], 12)
        return [int(i) for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]

    def found(**settings):
        rows = sorted(nearest_neighbours(vectors, queries, **settings).collect())
        return {q: [r.vec_id for r in rows if r.query_id == q] for q in range(0, 400, 10)}

    every = found(trees=2, depth=4, leaves_opened=32)
    assert every == {q: expected(q) for q in range(0, 400, 10)}
    some = found()
    assert np.mean([len(set(some[q]) & set(expected(q))) / 5 for q in some]) >= 0.9
    assert nearest_neighbours(vectors.limit(0), queries).count() == 0


def test_few_vectors_find_all_others(spark):
    for count in (2, 3, 6, 10):
        points = np.random.default_rng(count).normal(size=(count, 16))
        points[-1] = points[0]
        vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
        found = nearest_neighbours(vectors, vectors).groupBy("query_id").count().collect()
        assert {r.query_id: r["count"] for r in found} == {i: min(5, count - 1) for i in range(count)}


def test_queries_of_another_length_take_no_part(spark):
    rows = [(i, [float(i), 1.0, 2.0]) for i in range(8)] + [(20, [1.0, 2.0]), (21, [1.0] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    for search in (exact_top_k, nearest_neighbours):
        assert search(vectors, vectors.filter("vec_id >= 20")).count() == 0
        assert {r.query_id for r in search(vectors, vectors.filter("vec_id in (1, 20, 21)")).collect()} <= {1}
