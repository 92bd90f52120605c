"""The matchers against plain-Python scans of the same texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiscope.operators import matching as M
from lexiscope.operators.lexicon import lexicon_alpha_terms, lexicon_terms
from lexiscope.plans import tables
from tests import brute

# Made-up texts for the test: case, punctuation, accents, prefixes, tabs,
# newlines, no-break spaces, near misses and nested phrases.
ODD_TEXTS = [
    None,
    "",
    "   ",
    "Blub squeesh now",
    "BLUB SQUEESH blub",
    "#squeesh @squeesh 'squeesh' \"squeesh\".",
    "squeeshish squeesh_1 éqsqueesh squeeshes",
    "blub\tsqueesh blub\nsqueesh blub squeesh",
    "blub  squeesh",
    "squeesh squeesh squeesh",
    "squeesh,squeesh",
    "x.o.x and x.o.xx",
    "İstanbul squeesh",
    "vruitch pleenk stoak blub squeesh",
    "RT @x: squeesh https://t.example/squeesh",
]

LEXICON = [(1, "blub squeesh"), (2, "Squeesh"), (3, "squeesh"), (4, "x.o.x"), (5, "blub"),
           (6, "vruitch pleenk stoak blub"), (7, "9lives"), (8, "@squeesh")]


def _canon(terms):
    canon = {}
    for _, t in sorted(terms):
        canon[t.lower()] = t
    return canon


@pytest.fixture(scope="module")
def odd_posts(spark):
    rows = [(str(i), t) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "id string, text string")


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "position bigint, term string")


def _by_id(df, col):
    return {r["id"]: r[col] for r in df.select("id", col).collect()}


@pytest.mark.parametrize("matcher", [M.match_keywords, M.match_keywords_join])
def test_main_matchers_on_made_up_texts(odd_posts, lexicon, matcher):
    got = _by_id(matcher(odd_posts, lexicon), "match")
    canon = _canon(LEXICON)
    for i, text in enumerate(ODD_TEXTS):
        if text is None:
            assert str(i) not in got
        else:
            assert got[str(i)] == brute.match_keywords(text, canon), text


@pytest.mark.parametrize("matcher", [M.match_keywords, M.match_keywords_join])
def test_main_matchers_on_posts(spark, odd_dir, matcher):
    posts = tables.posts(spark, odd_dir)
    lex = tables.core_lexicon(spark, odd_dir)
    canon = _canon([(r.position, r.term) for r in lex.collect()])
    got = matcher(posts, lex).select("id", "text", "match", "n_matches").collect()
    assert len(got) == posts.filter(F.col("text").isNotNull()).count()
    flagged = 0
    for r in got:
        expect = brute.match_keywords(r.text, canon)
        assert r.match == expect, r.text
        assert r.n_matches == len(expect)
        flagged += bool(expect)
    assert flagged > 0


def test_join_matcher_on_annotated_lexicon(spark, small_dir):
    posts = tables.posts(spark, small_dir)
    lex = tables.abusive_lexicon(spark, small_dir)
    a, b = M.match_keywords(posts, lex), M.match_keywords_join(posts, lex)
    assert a.dtypes == b.dtypes
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_join_matcher_takes_more_terms_than_a_pattern(spark, odd_posts):
    extra = spark.range(len(LEXICON) + 1, 60_001).selectExpr("id AS position", "concat('blub ', id, ' term') AS term")
    large = spark.createDataFrame(LEXICON, "position bigint, term string").unionByName(extra)
    posts = odd_posts.unionByName(spark.createDataFrame([("more", "BLUB 59999 term, blub 59999 terms")], odd_posts.schema))
    got = _by_id(M.match_keywords_join(posts, large), "match")
    assert got.pop("more") == ["blub 59999 term", "blub"]
    canon = _canon(LEXICON)
    assert got == {str(i): brute.match_keywords(t, canon) for i, t in enumerate(ODD_TEXTS) if t is not None}


def test_large_lexicons_are_joined(spark, odd_posts, lexicon, monkeypatch):
    from lexiscope.operators.lexicon_review import compare_lexicons
    posts = odd_posts.withColumn("label", F.lit("hate"))

    def results():
        return [sorted(map(str, df.collect())) for df in (
            M.match_keywords(posts, lexicon), M.match_keywords(posts, lexicon, keep_null_text=True), M.flag_posts(posts, lexicon),
            M.only_matched(posts, lexicon), compare_lexicons(posts, {"all": lexicon, "few": lexicon.filter("position < 3")}))]

    compiled = results()
    monkeypatch.setattr(M, "MAX_LEXICON_TERMS", 2)
    assert results() == compiled and compiled[3]


def test_join_matcher_without_terms(odd_posts, lexicon):
    assert set(map(tuple, _by_id(M.match_keywords_join(odd_posts, lexicon.limit(0)), "match").values())) == {()}


def test_flag_agrees_with_match(spark, odd_dir):
    posts = tables.posts(spark, odd_dir)
    lex = tables.core_lexicon(spark, odd_dir)
    flagged = M.flag_posts(posts, lex).filter(F.col("text").isNotNull())
    matched = M.match_keywords(posts, lex)
    joined = flagged.select("id", "file_name", "text", "flagged").exceptAll(
        matched.select("id", "file_name", "text", (F.col("n_matches") > 0).alias("flagged")))
    assert joined.count() == 0


def test_case_sensitive_matcher(spark, odd_dir):
    posts = tables.posts(spark, odd_dir)
    lex = lexicon_alpha_terms(tables.core_lexicon(spark, odd_dir))
    terms = []
    for r in lex.orderBy("position").collect():
        if r.term not in terms:
            terms.append(r.term)
    for r in M.match_case_sensitive(posts, lex).collect():
        assert r.match == brute.match_case_sensitive(r.text, terms), r.text


def test_case_sensitive_matcher_on_made_up_texts(odd_posts, lexicon):
    terms = []
    for _, t in sorted(LEXICON):
        if t[0].isascii() and t[0].isalpha() and t not in terms:
            terms.append(t)
    alpha = lexicon_alpha_terms(lexicon)
    got = _by_id(M.match_case_sensitive(odd_posts, alpha), "match")
    for i, text in enumerate(ODD_TEXTS):
        if text is not None:
            assert got[str(i)] == brute.match_case_sensitive(text, terms), text


def test_first_matcher(spark, odd_dir, odd_posts, lexicon):
    for posts, lex in [(tables.posts(spark, odd_dir), tables.core_lexicon(spark, odd_dir)),
                       (odd_posts, lexicon)]:
        terms = []
        for r in lex.orderBy("position").collect():
            if r.term.lower() not in terms:
                terms.append(r.term.lower())
        for r in M.match_first(posts, lex).select("text", "matched").collect():
            assert r.matched == brute.match_first(r.text, terms), r.text


def test_lexicon_terms_strip_and_skip_blank(spark, odd_dir):
    lines = tables.table(spark, odd_dir, "lexicon_lines")
    terms = lexicon_terms(lines, "core").collect()
    assert all(t.term == t.term.strip() and t.term for t in terms)


def test_alternative_matchers_join_large_lexicons(spark, odd_dir, odd_posts, lexicon, monkeypatch):
    alpha = lexicon.filter(lexicon.term.rlike("^[A-Za-z]"))
    posts = tables.posts(spark, odd_dir)
    core = tables.core_lexicon(spark, odd_dir)

    def results():
        found = [M.match_case_sensitive(odd_posts, alpha), M.match_first(odd_posts, lexicon), M.match_first(posts, core),
                 M.match_case_sensitive(posts, core.filter(core.term.rlike("^[A-Za-z]")))]
        return [sorted(map(str, f.collect())) for f in found]

    compiled = results()
    monkeypatch.setattr(M, "MAX_LEXICON_TERMS", 2)
    assert results() == compiled


def test_patterns_in_parts_give_the_same_matches(spark, odd_dir, monkeypatch):
    posts = tables.posts(spark, odd_dir)
    pairs = M.compiled_terms(posts, tables.core_lexicon(spark, odd_dir))

    def results():
        found = posts.select("id", M.has_keyword(posts.text, pairs).alias("flagged"), M.keyword_matches(posts.text, pairs).alias("match"))
        return sorted(map(str, found.collect()))

    compiled = results()
    monkeypatch.setattr(M, "MAX_LEXICON_TERMS", 30)
    assert results() == compiled


def test_more_terms_than_one_pattern_holds(spark):
    # Made-up terms; the last two lie beyond the bound.
    terms = [f"term{i}" for i in range(M.MAX_LEXICON_TERMS)] + ["Zebra", "zebra stripes"]
    lexicon = spark.createDataFrame(list(enumerate(terms)), "position bigint, term string")
    posts = spark.createDataFrame([("1", "a zebra stripes, term7"), ("2", "Zebra! term49999"), ("3", None), ("4", "zebras")], "id string, text string")
    assert {r.id: r.matched for r in M.match_first(posts, lexicon).collect()} == {"1": "zebra", "2": "term49999", "3": None, "4": ""}
    assert {r.id: r.match for r in M.match_case_sensitive(posts, lexicon).collect()} == {"1": ["zebra stripes", "term7"], "2": ["Zebra", "term49999"], "4": []}


def test_listed_terms_share_their_beginnings(spark):
    terms = ["duck a", "duck", "duck ab", "duck-ab", "odd", "odd duck"]
    posts = spark.createDataFrame([("duck a duck ab duck-ab odd duck a",), ("duck-a Duck oddduck",)], "text string")
    lexicon = spark.createDataFrame(list(enumerate(terms)), "position bigint, term string")
    for r in M.match_case_sensitive(posts, lexicon).collect():
        assert r.match == brute.match_case_sensitive(r.text, terms)
    for r in M.match_first(posts, lexicon).collect():
        assert r.matched == brute.match_first(r.text, terms)
    # Trying every term at every place would take hours on many posts.
    for pattern in (M.case_sensitive_pattern(terms[3:]), M.first_term_pattern(terms[3:])):
        assert pattern.count("odd") == 1
