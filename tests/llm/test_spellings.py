"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lexiscope.llm import spellings


def is_near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)):] == long[same + 1:]


def plain_groups(counts):
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("bucket_letters", [spellings.BUCKET_LETTERS, 50])
def test_groups_of_random_words(spark, monkeypatch, bucket_letters):
    monkeypatch.setattr(spellings, "BUCKET_LETTERS", bucket_letters)
    chance, counts = random.Random(5), {}
    # Made-up words of few letters, so that many are near each other, in chains of growing counts too.
    while len(counts) < 700:
        word = "".join(chance.choices("abÿé", k=chance.randint(7, 9))) if chance.random() < 0.9 else "a" * chance.randint(7, 70)
        counts[word] = 10 ** chance.randint(0, 7) * chance.randint(1, 3)
    found = spellings.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert len(found) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain_groups(counts)


def test_words_of_whole_texts(spark):
    # Made-up texts: capitals, accents, words cut by other letters, and a very long run.
    texts = ["Grösse grÖsse GRÖSSE letters×letters, abc", None, "", "Ångström " * 40, "x" * 30_000, "wordsśwords letters", "letters letters"]
    rows = [(i, text, "clash") for i, text in enumerate(texts * 30)]
    counts = Counter()
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += len(run) >= 7
    found = spellings.document_words(spark.createDataFrame(rows, "doc_id bigint, text string, word string")).collect()
    assert {r.word: r.n for r in found} == {w: n for w, n in counts.items() if n}


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    assert spellings.group_spellings(spellings.document_words(documents)).count() == 0


def test_each_pair_is_found_once():
    words = ["aaaaaaa", "aaaaaaaa", "baaaaaa", "aaaaaab"]
    letters = np.array([list(w.ljust(8, "\0").encode()) for w in words], np.uint8)
    lengths = np.array([len(w) for w in words])
    found = Counter()
    for start, end in ((0, 1), (1, 3), (3, 8)):
        found.update(zip(*(side.tolist() for side in spellings.one_edit_apart(letters, lengths, 7, range(start, end))), strict=True))
    assert found == dict.fromkeys([(0, 1), (0, 2), (2, 0), (0, 3), (3, 0)], 1)
