"""Language identification against a plain count of n-grams and on held-out texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from lexiscope.llm import language

# Made-up syllables of three invented languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "ne"], "bb": ["sch", "ung", "der", "ein"], "cc": ["ção", "que", "lh", "os"]}
COLUMNS = "doc_id bigint, text string, lang string, lang_pred string"


def invented(chance, lang):
    return " ".join("".join(chance.choices(SYLLABLES[lang], k=2)) for _ in range(chance.randint(3, 40))).capitalize() + "."


def plain_grams(text):
    """All n-grams of a text's letters and blanks that hold a letter, and no two blanks in a row."""
    blanked = "".join(c if c.isalpha() else " " for c in f" {(text or '').lower()} ")
    grams = (blanked[i:i + n] for n in (1, 2, 3) for i in range(len(blanked) - n + 1))
    return Counter(g for g in grams if g.strip() and "  " not in g)


@pytest.mark.parametrize("part", [1 << 20, 7])
def test_grams_of_whole_texts_whatever_the_parts(monkeypatch, part):
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", part)
    texts = ["Das  ist, gut", None, "", "12 3", "x", "a-b", "ça\nva İst " * 5]
    found = [Counter() for _ in texts]
    for buckets, owners in language.gram_buckets(texts, 1 << 30):
        for bucket, owner in zip(buckets.tolist(), owners.tolist(), strict=True):
            found[owner][bucket] += 1
    for text, counts in zip(texts, found, strict=True):
        assert sorted(counts.values()) == sorted(plain_grams(text).values())


def test_unseen_texts(spark):
    chance = random.Random(4)
    rows = [(i, invented(chance, lang), lang, "clash") for i, lang in enumerate(chance.choices(list(SYLLABLES), k=400))]
    model = language.fit_languages(spark.createDataFrame(rows[:200] + [(1, None, "aa", ""), (2, "ka", None, "")], COLUMNS))
    assert model.languages == sorted(SYLLABLES)
    odd = [(1000, None, "aa", ""), (1001, "", "aa", ""), (1002, "12 !?", "aa", ""), (None, "ung " * 300_000, "aa", ""), (None, "ka", None, "")]
    found = {r.doc_id: r for r in language.predict_languages(spark.createDataFrame(rows[200:] + odd, COLUMNS), model).collect() if r.doc_id}
    assert np.mean([found[i].lang_pred == lang for i, _, lang, _ in rows[200:]]) > 0.98
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [(found[i].lang_pred, found[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert language.fit_languages(empty) is None
    assert language.predict_languages(spark.createDataFrame([(1, "ka", "aa", "")], COLUMNS), None).first().lang_pred == "und"
    assert language.predict_languages(empty, None).count() == 0


def test_held_out_languages_are_never_learned(spark, tmp_path):
    ids = spark.range(60).selectExpr("id as doc_id")
    marked = ids.withColumn("held", language.is_held_out(ids.doc_id))
    # Only held-out documents are in the language bb, so it cannot be predicted.
    rows = [(r.doc_id, "sch ung der" if r.held else "ka to mi", "bb" if r.held else "aa") for r in marked.collect()]
    assert {lang for _, _, lang in rows} == {"aa", "bb"}
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = language.document_languages(spark, str(tmp_path)).collect()
    assert {r.lang_pred for r in found} == {"aa"} and {r.doc_id for r in found if r.held_out} == {i for i, _, lang in rows if lang == "bb"}
