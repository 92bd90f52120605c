"""Lexicon preparation: stripping, case folding, filtering and merging lists.

A lexicon is a DataFrame ``(position bigint, term string)``; order matters
because the spelling reported for a case-folded term is that of its last line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.functions.text import ASCII_WORD, sql_strip, strip_ws

ANNOTATED_POS = ("noun", "verb", "adj")


def scan_lexicon(lines: DataFrame) -> DataFrame:
    """Raw word-list lines to ``(lexicon, position, term)``, outer white space removed.

    Order, repeats, case and blank lines are kept.
    """
    return lines.select("lexicon", "position", strip_ws("line").alias("term"))


def lexicon_terms(lines: DataFrame, lexicon: str = "core", with_tag: bool = False) -> DataFrame:
    """One list's non-empty stripped terms ``(position, term[, tag])``."""
    cols = [F.col("position"), strip_ws("line").alias("term")]
    if with_tag:
        cols.append(F.col("tag"))
    return (
        lines.filter(F.col("lexicon") == lexicon)
        .select(*cols)
        .filter(F.col("term") != "")
        .dropDuplicates(["position"])
    )


def lexicon_canonical(terms: DataFrame) -> DataFrame:
    """Collapse terms equal after lower-casing; the last line's spelling is reported."""
    return (
        terms.withColumn("term_key", F.lower("term"))
        .groupBy("term_key")
        .agg(
            F.max_by("term", "position").alias("term"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
            F.count("*").alias("n_lines"),
        )
    )


def lexicon_alpha_terms(terms: DataFrame) -> DataFrame:
    """Terms starting with an ASCII letter (what the case-sensitive matcher accepts)."""
    return terms.filter(F.col("term").rlike("^[A-Za-z]")).select("position", "term")


def parse_annotated(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``word_pos<TAB>TRUE|FALSE`` lines.

    Returns ``(valid, quarantine)``: valid rows ``(position, term, pos, abusive)``
    and invalid ones ``(position, line)``.
    """
    s = strip_ws("line")
    parts = F.split(s, "\t", -1)
    head = parts.getItem(0)
    flag = F.upper(F.element_at(parts, -1))
    pos = F.substring_index(head, "_", -1)
    term = F.regexp_extract(head, r"(?s)^(.*)_[^_]*$", 1)
    valid = (
        (F.size(parts) == 2)
        & head.contains("_")
        & pos.isin(*ANNOTATED_POS)
        & (term != "")
        & flag.isin("TRUE", "FALSE")
    )
    parsed = lines.select(
        "position",
        "line",
        valid.alias("_valid"),
        term.alias("term"),
        pos.alias("pos"),
        (flag == "TRUE").alias("abusive"),
    )
    good = parsed.filter("_valid").select("position", "term", "pos", "abusive")
    bad = parsed.filter(~F.col("_valid")).select("position", "line")
    return good, bad


def lexicon_abusive_terms(annotated: DataFrame) -> DataFrame:
    """Plain lexicon of the words marked abusive, one row per valid line."""
    return annotated.filter("abusive").select("position", "term")


_SQL_STRIP = sql_strip("line")

# SQL statements of the lexicon queries over the ``lexicon_lines`` and
# ``annotated_terms`` tables.
SCAN_LEXICON_SQL = f"""
SELECT lexicon, position, {_SQL_STRIP} AS term
FROM lexicon_lines
"""

_CORE_TERMS_SQL = f"""
WITH terms AS (
    SELECT position, {_SQL_STRIP} AS term
    FROM lexicon_lines
    WHERE lexicon = 'core'
)
"""

LEXICON_CANONICAL_SQL = _CORE_TERMS_SQL + """
SELECT lower(term) AS term_key,
       arg_max(term, position) AS term,
       min(position) AS first_position,
       max(position) AS last_position,
       count(*) AS n_lines
FROM terms
WHERE term <> ''
GROUP BY lower(term)
"""

LEXICON_ALPHA_TERMS_SQL = _CORE_TERMS_SQL + """
SELECT position, term
FROM terms
WHERE regexp_matches(term, '^[A-Za-z]')
"""

SCAN_ANNOTATED_LEXICON_SQL = f"""
WITH split_lines AS (
    SELECT position, str_split({_SQL_STRIP}, chr(9)) AS parts
    FROM annotated_terms
), parsed AS (
    SELECT position,
           parts[1] AS head,
           regexp_extract(parts[1], '(?s)^(.*)_[^_]*$', 1) AS term,
           regexp_extract(parts[1], '_([^_]*)$', 1) AS pos,
           upper(parts[2]) AS flag
    FROM split_lines
    WHERE len(parts) = 2
)
SELECT position, term, pos, flag = 'TRUE' AS abusive
FROM parsed
WHERE contains(head, '_')
  AND pos IN ('noun', 'verb', 'adj')
  AND term <> ''
  AND flag IN ('TRUE', 'FALSE')
"""

LEXICON_ABUSIVE_TERMS_SQL = f"""
SELECT position, term
FROM ({SCAN_ANNOTATED_LEXICON_SQL}) AS annotated
WHERE abusive
"""


def _combine(sequence: DataFrame, extra_cols: list[str]) -> DataFrame:
    """Case-fold an ordered sequence ``(seq, term, ...)`` into ranked terms.

    The spelling (and extra columns) come from the last occurrence; position
    ranks terms by their first occurrence, from 1 without gaps.
    """
    last = F.max_by(F.struct("term", *extra_cols), "seq")
    folded = (
        sequence.filter(F.col("term") != "")
        .withColumn("term_key", F.lower("term"))
        .groupBy("term_key")
        .agg(F.min("seq").alias("first_seq"), last.alias("_last"),
             F.sort_array(F.collect_set("lexicon")).alias("lexicons"))
    )
    # One row per distinct term: a global rank over a small, folded lexicon.
    rank = F.row_number().over(Window.orderBy("first_seq")).cast("bigint")
    return folded.select(rank.alias("position"), "_last.*", "lexicons")


def _sequence(lines: DataFrame, lists: list[str]) -> DataFrame:
    order = F.create_map(*[x for i, name in enumerate(lists) for x in (F.lit(name), F.lit(i))])
    return (
        lines.filter(F.col("lexicon").isin(*lists))
        .dropDuplicates(["lexicon", "position"])
        .select(
            F.struct(order[F.col("lexicon")].alias("list_no"), F.col("position").alias("pos")).alias("seq"),
            F.col("lexicon"),
            strip_ws("line").alias("term"),
            F.col("tag"),
        )
    )


def lexicon_union(lines: DataFrame, lists: tuple[str, ...] = ("core", "annex")) -> DataFrame:
    """Merge word lists in the given order into one case-folded lexicon."""
    merged = _combine(_sequence(lines, list(lists)), [])
    return merged.select("position", "term", "lexicons")


def lexicon_prepare(lines: DataFrame, abusive: DataFrame,
                    lists: tuple[str, ...] = ("core", "annex")) -> DataFrame:
    """Combined lexicon ``(position, term, tag)`` of word lists then abusive annotated words."""
    seq = _sequence(lines, list(lists))
    annotated = abusive.select(
        F.struct(F.lit(len(lists)).alias("list_no"), F.col("position").alias("pos")).alias("seq"),
        F.lit("annotated").alias("lexicon"),
        F.col("term"),
        F.lit(None).cast("string").alias("tag"),
    )
    merged = _combine(seq.unionByName(annotated), ["tag"])
    return merged.select("position", "term", "tag")


def lexicon_tags(terms: DataFrame) -> DataFrame:
    """``(keyword, tag)``: each case-folded term's reported spelling and the tag of its line.

    ``terms`` is ``(position, term, tag)``; the line with the largest position
    among case variants gives both.
    """
    last = F.max_by(F.struct("term", "tag"), "position")
    return (
        terms.groupBy(F.lower("term").alias("term_key"))
        .agg(last.alias("v"))
        .select(F.col("v.term").alias("keyword"), F.col("v.tag").alias("tag"))
    )


def nested_terms(canonical: DataFrame) -> DataFrame:
    """Pairs (term, inner_term) where inner_term occurs as whole words inside term.

    Occurrences follow the main matcher's rule: case ignored, starting at the
    start or after an ASCII non-word character, ending at the end or before
    one; every occurrence counts, overlapping ones included.  Each term's
    whole-word spans (every valid start to every valid end) are listed inside
    its row and equi-joined with the terms, so no pair of terms is enumerated.
    """
    word = f"^[{ASCII_WORD}]$"
    k = F.col("outer_l")
    n = F.length(k)
    starts = F.filter(F.sequence(F.lit(1), n),
                      lambda p: (p == 1) | ~F.substring(k, p - 1, 1).rlike(word))
    ends = F.filter(F.sequence(F.lit(1), n),
                    lambda q: (q == n) | ~F.substring(k, q + 1, 1).rlike(word))
    spans = F.flatten(F.transform(starts, lambda p: F.transform(
        F.filter(ends, lambda q: q >= p), lambda q: F.substring(k, p, q - p + 1))))
    outer = (
        canonical.select("term", F.col("term_key").alias("outer_l"))
        .filter(n > 0)
        .select("term", F.explode(F.array_distinct(spans)).alias("span"))
    )
    inner = canonical.select(F.col("term").alias("inner_term"), F.col("term_key").alias("span"))
    return (
        outer.join(inner, "span")
        .filter(F.col("term") != F.col("inner_term"))
        .select("term", "inner_term")
    )
