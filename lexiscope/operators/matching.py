"""Lexicon matchers: find lexicon terms in post text.

Three matchers share one input shape (a posts DataFrame with a ``text``
column) and differ in their rules:

* :func:`match_keywords` - the main matcher.  Case is ignored, words are runs
  of ASCII letters, digits and underscore, the longest term at a start wins,
  matches never overlap and one character after each match is skipped.  The
  lexicon is compiled into one regular expression shaped as a character trie,
  so the work per text position is bounded by the longest term, not by the
  number of terms, and the whole match runs inside the JVM on each partition
  without any shuffle.
* :func:`match_keywords_join` - the same rules and results for a lexicon of
  any size: the phrases of the texts are joined with the table of terms, so no
  term ever reaches the driver.
* :func:`match_case_sensitive` and :func:`match_first` - the alternative
  matchers: case-sensitive Unicode whole words, first listed term wins; and
  the first white-space-delimited term of the lower-cased text.

All compile a lexicon of at most ``MAX_LEXICON_TERMS`` terms, read once on the
driver, and join a larger one; the matches are the same.  A stream compiles a
larger one in several patterns.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.operators.lexicon import lexicon_canonical

# Upper bound for the terms compiled into one pattern.
MAX_LEXICON_TERMS = 50_000

_ASCII_WORD_CLASS = "[a-z0-9_]"
_ASCII_NON_WORD_CLASS = "[^a-z0-9_]"
# Unicode word characters of the case-sensitive matcher: letters, marks,
# decimal digits and connector punctuation.
_UNICODE_WORD_CLASS = r"[\p{L}\p{M}\p{Nd}\p{Pc}]"

_NON_SPACE_CLASS = "[^ \\t\\n\\r\\f\\x0B]"


class LexiconTooLarge(ValueError):
    """A lexicon above the size that is compiled into a pattern."""


def collect_terms(lexicon: DataFrame, cols: list[str], order_by: str) -> list[tuple]:
    """Read a lexicon of up to MAX_LEXICON_TERMS terms to the driver."""
    rows = lexicon.select(*cols).orderBy(order_by).limit(MAX_LEXICON_TERMS + 1).collect()
    if len(rows) > MAX_LEXICON_TERMS:
        raise LexiconTooLarge(f"more than {MAX_LEXICON_TERMS} terms")
    return [tuple(r) for r in rows]


def regex_literal(text: str) -> str:
    """Java regex source matching ``text`` literally."""
    out = []
    for ch in text:
        if ch.isascii() and not ch.isalnum():
            out.append("\\" + ch if ch not in " \t\n\r\f\x0b" else _escape_space(ch))
        else:
            out.append(ch)
    return "".join(out)


def _escape_space(ch: str) -> str:
    return {" ": " ", "\t": "\\t", "\n": "\\n", "\r": "\\r", "\f": "\\f", "\x0b": "\\x0B"}[ch]


def trie_pattern(keys: list[str], end: str) -> str:
    """Alternation of ``keys`` as a character trie, longest continuation first.

    At every node the longer continuations are tried before the node's own
    end, whose check is ``end`` (a zero-width assertion).  Distinct children
    start with distinct characters, so at most one child can match the text,
    and the first successful path is the longest term occurring there.
    """
    root: dict = {}
    for key in keys:
        node = root
        for ch in key:
            node = node.setdefault(ch, {})
        node[None] = True

    def emit(node: dict) -> str:
        alts = [regex_literal(ch) + emit(child) for ch, child in sorted(
            ((c, n) for c, n in node.items() if c is not None))]
        if None in node:
            alts.append(end)
        if len(alts) == 1:
            return alts[0]
        return "(?:" + "|".join(alts) + ")"

    return emit(root)


def compiled_terms(posts: DataFrame, lexicon: DataFrame) -> list[tuple[str, str]] | None:
    """``(term_key, term)`` pairs of a ``(position, term)`` lexicon, case folded, or None if it has to be joined.

    Spark lower-cases the keys, so keys and text are folded by the same rules.  A
    stream joins no lexicon: it reads one of any size and compiles it in parts.
    """
    canon = lexicon_canonical(lexicon).select("term_key", "term")
    if posts.isStreaming:
        return [tuple(r) for r in canon.orderBy("term_key").collect()]
    try:
        return collect_terms(canon, ["term_key", "term"], "term_key")
    except LexiconTooLarge:
        return None


def _parts(pairs: list[tuple[str, str]]) -> list[list[str]]:
    """The keys in lists short enough for a pattern each."""
    return [[k for k, _ in pairs[at:at + MAX_LEXICON_TERMS]] for at in range(0, len(pairs), MAX_LEXICON_TERMS)]


def _spelling(pairs: list[tuple[str, str]]) -> Column:
    """A map from each lower-cased key to its reported spelling."""
    return F.map_from_arrays(F.array(*[F.lit(k) for k, _ in pairs]), F.array(*[F.lit(t) for _, t in pairs]))


def keyword_pattern(keys: list[str]) -> str:
    """The main matcher's pattern over lower-cased text.

    An occurrence starts at the text start or after an ASCII non-word
    character, and may not start where the previous match ended (that
    character is skipped); it ends at the text end or before a non-word
    character.
    """
    end = f"(?!{_ASCII_WORD_CLASS})"
    return (
        first_char_guard(keys)
        + r"(?:^|(?!\G))"
        + f"(?<!{_ASCII_WORD_CLASS})"
        + "(" + trie_pattern(keys, end) + ")"
    )


def occurrence_pattern(keys: list[str]) -> str:
    """The longest key at every place where one occurs, overlapping others or not."""
    return f"{first_char_guard(keys)}(?<!{_ASCII_WORD_CLASS})(?=({trie_pattern(keys, f'(?!{_ASCII_WORD_CLASS})')}))"


def first_char_guard(keys: list[str]) -> str:
    """A lookahead for the characters that start some key.

    Most text positions start no term; the one-character class test rejects
    them before the boundary checks and the trie alternation are tried.
    """
    chars = sorted({k[0] for k in keys if k})
    members = "".join("\\" + c if c.isascii() and not c.isalnum() else c for c in chars)
    return f"(?=[{members}])"


def keyword_matches(text: Column, pairs: list[tuple[str, str]]) -> Column:
    """Array of reported spellings of the main matcher's matches in ``text``."""
    if not pairs:
        return F.when(text.isNotNull(), F.array().cast("array<string>"))
    parts, lowered, spelling = _parts(pairs), F.lower(text), _spelling(pairs)
    if len(parts) == 1:
        return F.transform(F.regexp_extract_all(lowered, F.lit(keyword_pattern(parts[0])), 1), lambda m: F.element_at(spelling, m))
    # The longest term of each part at every start; the matches are among these.
    held = F.array_distinct(F.concat(*(F.regexp_extract_all(lowered, F.lit(occurrence_pattern(keys)), 1) for keys in parts)))
    terms = F.transform(held, lambda k: F.struct(k.alias("term_key"), F.element_at(spelling, k).alias("term")))
    return F.when(text.isNotNull(), matches_among(lowered, terms))


def match_keywords(posts: DataFrame, lexicon: DataFrame, text_col: str = "text",
                   keep_null_text: bool = False) -> DataFrame:
    """Add ``match`` (reported spellings in text order) and ``n_matches``.

    ``lexicon`` is ``(position, term)`` with stripped, non-empty terms.  Rows
    with NULL text are dropped unless ``keep_null_text`` (then match is NULL
    and n_matches 0).
    """
    pairs = compiled_terms(posts, lexicon)
    if pairs is None:
        return match_keywords_join(posts, lexicon, text_col, keep_null_text)
    src = posts if keep_null_text else posts.filter(F.col(text_col).isNotNull())
    match = keyword_matches(F.col(text_col), pairs)
    return src.withColumn("match", match).withColumn(
        "n_matches", F.coalesce(F.size("match"), F.lit(0)).cast("int")
        if keep_null_text else F.size("match").cast("int")
    )


def has_keyword(text: Column, pairs: list[tuple[str, str]]) -> Column:
    """Whether ``text`` has a main-matcher match: a search that stops at the first; NULL gives false."""
    if not pairs:
        return F.lit(False)
    found = reduce(Column.__or__, (F.lower(text).rlike(keyword_pattern(keys)) for keys in _parts(pairs)))
    return F.coalesce(found, F.lit(False))


def flag_posts(posts: DataFrame, lexicon: DataFrame, text_col: str = "text", flag: str = "flagged") -> DataFrame:
    """Keep every row and add the column ``flag``: the text has at least one main-matcher match."""
    pairs = compiled_terms(posts, lexicon)
    if pairs is None:
        matched = match_keywords_join(posts, lexicon, text_col, keep_null_text=True)
        return matched.withColumn(flag, F.col("n_matches") > 0).select(*posts.columns, flag)
    return posts.withColumn(flag, has_keyword(F.col(text_col), pairs))


def only_matched(posts: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """The posts with a match and their ``match`` array, which is built for these posts alone."""
    pairs, text = compiled_terms(posts, lexicon), F.col(text_col)
    if pairs is None:
        return match_keywords_join(posts, lexicon, text_col).filter("n_matches > 0").drop("n_matches")
    return posts.filter(has_keyword(text, pairs)).withColumn("match", keyword_matches(text, pairs))


def pieces(text: Column, word: str) -> Column:
    """The runs of ``word`` characters in a text, and each other character but white space."""
    return F.regexp_extract_all(text, F.lit(rf"{word}+|\S"), F.lit(0))


def with_held_terms(posts: DataFrame, text: Column, terms: DataFrame, word: str) -> DataFrame:
    """Add ``_terms``: the rows of ``terms`` whose longest piece stands in ``text``, few of all; NULL if none.

    A term can only occur where all of its pieces do.  ``terms`` has a ``term_key``
    each; Spark broadcasts them if they are few and shuffles otherwise.  Texts are
    told apart by their SHA-256, and a text posted many times is combined first.
    """
    longest = F.array_max(F.transform(pieces(F.col("term_key"), word), lambda p: F.struct(F.length(p).alias("length"), p.alias("piece"))))
    keyed = terms.select(longest["piece"].alias("_piece"), F.struct(*terms.columns).alias("_term"))
    # Rows without text get a key each, so that they spread over all tasks.
    src = posts.withColumn("_text_key", F.coalesce(F.sha2(text, 256), F.monotonically_increasing_id().cast("string")))
    held = (
        src.select("_text_key", F.explode(F.array_distinct(pieces(text, word))).alias("_piece"))
        .join(keyed, "_piece").groupBy("_text_key").agg(F.collect_set("_term").alias("_terms"))
    )
    return src.join(held, "_text_key", "left").drop("_text_key")


def any_of(terms: Column, end: Callable[[Column], Column] = lambda term: F.lit("")) -> Column:
    """Regex source matching any of an array of literal terms, the first that fits; ``end`` follows each."""
    # The closing \\E cannot stand in a quoted term, so one that holds it is cut there.
    quoted = F.transform(terms, lambda t: F.concat(F.lit("\\Q"), F.replace(t, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"), end(t)))
    return F.concat(F.lit("(?:"), F.array_join(quoted, "|"), F.lit(")"))


def matches_among(text: Column, terms: Column) -> Column:
    """The main matcher's matches of a lower-cased text among a few ``terms`` (``term_key``, ``term``)."""
    longest_first = F.sort_array(F.transform(terms, lambda t: F.struct(F.length(t["term_key"]), t["term_key"].alias("key"))), asc=False)
    pattern = F.concat(F.lit(rf"(?:^|(?!\G))(?<!{_ASCII_WORD_CLASS})("), any_of(longest_first["key"]), F.lit(f")(?!{_ASCII_WORD_CLASS})"))
    spelling = F.map_from_entries(terms)
    found = F.transform(F.regexp_extract_all(text, pattern, 1), lambda m: F.element_at(spelling, m))
    return F.when(F.size(terms) > 0, found).otherwise(F.array().cast("array<string>"))


def match_keywords_join(posts: DataFrame, lexicon: DataFrame, text_col: str = "text",
                        keep_null_text: bool = False) -> DataFrame:
    """The results of :func:`match_keywords`, for a lexicon of any size.

    The words of every text are joined with those of the terms, which tells the
    few terms a text may hold; the matches are then taken among these.
    """
    lowered = F.lower(F.col(text_col))
    src = posts if keep_null_text else posts.filter(F.col(text_col).isNotNull())
    held = with_held_terms(src, lowered, lexicon_canonical(lexicon).select("term_key", "term"), _ASCII_WORD_CLASS)
    match = F.when(F.col(text_col).isNotNull(), matches_among(lowered, F.col("_terms")))
    return held.withColumn("match", match).select(*posts.columns, "match", F.coalesce(F.size("match"), F.lit(0)).alias("n_matches"))


def first_listed(lexicon: DataFrame, key: Column | str) -> DataFrame:
    """Each distinct ``term_key`` with the ``position`` where it is listed first."""
    return lexicon.select("position", (F.col(key) if isinstance(key, str) else key).alias("term_key")).groupBy("term_key").agg(F.min("position").alias("position"))


def in_list_order(terms: Column) -> Column:
    """The keys of held terms (``term_key``, ``position``) as the lexicon lists them."""
    return F.sort_array(F.transform(terms, lambda t: F.struct(t["position"], t["term_key"].alias("key"))))["key"]


def listed_pattern(terms: list[str], end: Callable[[str], str]) -> str:
    """Alternation of literal terms where the first listed one wins; ``end`` gives the check after a term.

    Terms with the same beginning share it, so a place in the text is tried for few
    of them.  Two terms that go on with different characters never fit the same
    place; only a whole term and those that go on from it have to keep their order.
    """

    def emit(rest: list[tuple[str, str]]) -> str:
        alts, branches = [], {}
        for tail, check in [*rest, ("", None)]:
            if tail:
                branches.setdefault(tail[0], []).append((tail[1:], check))
                continue
            alts += [regex_literal(ch) + emit(tails) for ch, tails in branches.items()]
            branches = {}
            if check is not None:
                alts.append(check)
        return alts[0] if len(alts) == 1 else "(?:" + "|".join(alts) + ")"

    return emit([(t, end(t)) for t in terms])


def case_sensitive_pattern(terms: list[str]) -> str:
    """Alternation of whole-word terms in list order, case kept (Unicode words)."""
    w = _UNICODE_WORD_CLASS

    def is_word(ch: str) -> bool:
        kind = unicodedata.category(ch)
        return kind[0] in "LM" or kind in ("Nd", "Pc")

    def end(term: str) -> str:
        return f"(?!{w})" if is_word(term[-1]) else f"(?={w})"

    # The start check depends on the first character alone.
    starts = {f"(?<!{w})": [t for t in terms if is_word(t[0])], f"(?<={w})": [t for t in terms if not is_word(t[0])]}
    alts = [start + listed_pattern(some, end) for start, some in starts.items() if some]
    return first_char_guard(terms) + "(" + "|".join(alts) + ")"


def match_case_sensitive(posts: DataFrame, alpha_terms: DataFrame, text_col: str = "text") -> DataFrame:
    """All whole-word occurrences, case kept, first listed term wins at a position.

    ``alpha_terms`` is ``(position, term)``; repeats are dropped keeping the
    first.  Matches are reported as written in the text.
    """
    src, listed = posts.filter(F.col(text_col).isNotNull()), first_listed(alpha_terms, "term")
    try:
        terms = [t for t, in collect_terms(listed, ["term_key"], "position")]
    except LexiconTooLarge:
        w = _UNICODE_WORD_CLASS

        def end(term: Column) -> Column:
            return F.when(F.right(term, F.lit(1)).rlike(w), f"(?!{w})").otherwise(f"(?={w})")

        held = with_held_terms(src, F.col(text_col), listed, w)
        pattern = F.concat(F.lit(f"((?<!{w})"), any_of(in_list_order(F.col("_terms")), end), F.lit(")"))
        match = F.coalesce(F.regexp_extract_all(text_col, pattern, F.lit(1)), F.array().cast("array<string>"))
        return held.withColumn("match", match).drop("_terms").withColumn("n_matches", F.size("match").cast("int"))
    if terms:
        match = F.regexp_extract_all(F.col(text_col), F.lit(case_sensitive_pattern(terms)), 1)
    else:
        match = F.array().cast("array<string>")
    return src.withColumn("match", match).withColumn("n_matches", F.size("match").cast("int"))


def first_term_pattern(terms: list[str]) -> str:
    """Leftmost white-space-delimited term, first listed term at that start."""
    return first_char_guard(terms) + f"(?<!{_NON_SPACE_CLASS})" + listed_pattern(terms, lambda _: f"(?!{_NON_SPACE_CLASS})")


def match_first(posts: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``matched``: the first delimited term in the lower-cased text, '' if none.

    ``lexicon`` is ``(position, term)``; terms are lower-cased by Spark and
    kept in position order.  NULL text gives NULL.
    """
    text, listed = F.lower(F.col(text_col)), first_listed(lexicon, F.lower("term"))
    try:
        terms = [t for t, in collect_terms(listed, ["term_key"], "position")]
    except LexiconTooLarge:
        held = with_held_terms(posts, text, listed, _NON_SPACE_CLASS)
        pattern = F.concat(F.lit(f"(?<!{_NON_SPACE_CLASS})"), any_of(in_list_order(F.col("_terms"))), F.lit(f"(?!{_NON_SPACE_CLASS})"))
        first = F.coalesce(F.regexp_substr(text, pattern), F.lit(""))
        return held.withColumn("matched", F.when(text.isNotNull(), first)).drop("_terms")
    if terms:
        matched = F.regexp_extract(text, first_term_pattern(terms), 0)
    else:
        matched = F.when(text.isNotNull(), F.lit(""))
    return posts.withColumn("matched", matched)
