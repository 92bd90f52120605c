"""Re-flagging after word-list changes, and disguised terms, against matching everything in plain Python."""

from __future__ import annotations

import collections
import random

import pytest
import regex

from lexiscope.operators import disguises
from lexiscope.operators.lexicon import lexicon_canonical
from lexiscope.plans import jobs, reflags, tables
from tests import brute


def canon(lexicon):
    return {r.term.lower(): r.term for r in sorted(lexicon.collect(), key=lambda r: r.position)}


def as_rows(frame, *columns):
    return collections.Counter(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in columns)) for r in frame.collect())


def test_changed_list_gives_what_a_full_run_gives(spark, odd_dir, tmp_path):
    store, posts = f"{tmp_path}/store", tables.posts(spark, odd_dir)
    old, new = canon(tables.core_lexicon(spark, odd_dir)), canon(tables.tagged_lexicon(spark, odd_dir))
    found = as_rows(jobs.reflag_posts(spark, odd_dir, store), "id", "file_name", "old_match", "new_match")
    rows = [(r.id, r.file_name, r.text, tuple(brute.match_keywords(r.text, old)), tuple(brute.match_keywords(r.text, new)))
            for r in posts.collect() if r.text is not None]
    assert found == collections.Counter((i, file, a, b) for i, file, _, a, b in rows if a != b) and found
    full_run = collections.Counter((i, file, text, b) for i, file, text, _, b in rows if b)
    assert as_rows(reflags.flagged_posts(spark, store), "id", "file_name", "text", "match") == full_run
    # The same list again changes nothing, and the old one brings the first state back.
    assert reflags.apply_word_list(posts, tables.tagged_lexicon(spark, odd_dir), store).count() == 0
    assert as_rows(reflags.flagged_posts(spark, store), "id", "file_name", "text", "match") == full_run
    reflags.apply_word_list(posts, tables.core_lexicon(spark, odd_dir), store)
    assert as_rows(reflags.flagged_posts(spark, store), "id", "match") == collections.Counter((i, a) for i, _, _, a, _ in rows if a)


def test_only_posts_with_a_changed_term_are_matched_again(spark, tmp_path):
    # Made-up posts and terms.
    texts = {"1": "a Mild word", "2": "mildly put", "3": "*** stars", "4": "mild", "5": None, "6": "other words", "7": "two words here"}
    posts = spark.createDataFrame(list(texts.items()), "id string, text string")
    lexicon = spark.createDataFrame([(1, "other"), (2, "mild")], "position bigint, term string")
    reflags.start(posts, lexicon, f"{tmp_path}/store")
    changed = reflags.changed_terms(lexicon_canonical(lexicon), lexicon_canonical(spark.createDataFrame(
        [(1, "other"), (2, "Mild"), (3, "***"), (4, "two words")], "position bigint, term string")))
    assert {r.term_key for r in changed.collect()} == {"mild", "***", "two words"}
    affected = {r.id for r in reflags.affected_posts(posts, changed, f"{tmp_path}/store").collect()}
    # "words" is the longest word of its term, so other posts with it are looked at as well.
    assert affected == {"1", "3", "4", "6", "7"}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_disguises(posts, terms):
    counts = collections.defaultdict(lambda: [0, 0])
    for text in posts:
        missed = not brute.match_keywords(text, terms)
        for word in {w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}_]+", text or "")}:
            counts[word][0] += 1
            counts[word][1] += missed
    single = {k: t for k, t in terms.items() if regex.fullmatch(r"[\p{L}\p{M}\p{Nd}_]{5,}", t)}
    return {(term, word, edits(key, word), *n) for word, n in counts.items() if word not in terms
            for key, term in single.items() if abs(len(key) - len(word)) < 3 and edits(key, word) <= 2}


def test_disguised_terms_of_the_posts(spark, small_dir):
    found = {tuple(r) for r in jobs.disguised_terms(spark, small_dir).collect()}
    texts = [r.text for r in tables.posts(spark, small_dir).select("text").collect()]
    assert found == plain_disguises(texts, canon(tables.core_lexicon(spark, small_dir))) and found


@pytest.mark.parametrize("terms", [{"clown": "Clown", "aabba": "aabba", "two words": "two words", "bab": "bab"}, {}])
def test_disguised_terms_of_random_words(spark, terms):
    chance = random.Random(3)
    # Made-up texts of words near the terms, and a very long one.
    texts = ["".join(chance.choices("ab é", k=60)) for _ in range(80)] + ["CL0WN cloown clownn, c_l_own", None, "", "a" * 20_000]
    flagged = spark.createDataFrame([(t, bool(brute.match_keywords(t, terms))) for t in texts], "text string, flagged boolean")
    lexicon = spark.createDataFrame(list(enumerate(terms.values())), "position bigint, term string")
    found = disguises.disguised_terms(flagged, lexicon_canonical(lexicon)).collect()
    assert {tuple(r) for r in found} == plain_disguises(texts, terms) and len(set(found)) == len(found)
