"""The learned flagger ranks held-out harmful posts above harmless ones better than chance."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexiscope.plans import jobs


def _auc(pairs):
    """Share of (harmful, harmless) pairs ranked correctly, ties counting half."""
    pos = sorted(s for s, t in pairs if t)
    neg = sorted(s for s, t in pairs if not t)
    wins, j, k = 0.0, 0, 0
    for p in pos:
        while j < len(neg) and neg[j] < p:
            j += 1
        k = j
        while k < len(neg) and neg[k] == p:
            k += 1
        wins += j + 0.5 * (k - j)
    return wins / (len(pos) * len(neg))


def test_held_out_ranking(spark, data_root):
    scored = jobs.learned_flagger(spark, f"{data_root}/sf0.01")
    test = scored.filter(F.col("split") == "test").withColumn(
        "truth", F.col("label_class").isin("hate", "offensive"))
    rows = test.select("model_score", "truth").collect()
    assert len(rows) > 50
    assert _auc([(r.model_score, r.truth) for r in rows]) > 0.55
    assert scored.filter(F.col("split") == "unlabelled").count() > 0
    assert scored.select("id").distinct().count() == scored.count()
