"""Grouping spelling variants: every word leads to the far more frequent word one letter away.

Two words one edit apart agree before and after that edit.  The shorter word's
places are cut into pieces, and for each piece a word is filed under what it has
before and after it, so near words meet in one bucket whichever piece holds
their edit.  A bucket is searched through bitsets, one per position and letter,
with a bit for each of its words: a few operations on whole sets find all words
that agree with a query up to some place, and those that have used up their one
edit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.near_duplicates import stored

RUN = r"[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST_WORD, FEWEST_OCCURRENCES, FORM_RATIO = 7, 2, 10
DROPPED_LETTER_EVERY = 31
PIECES = 4
# Buckets hold about this many letters, so that a search of long words takes no more memory.
BUCKET_LETTERS = 20_000
# Words of at least this length share one count of buckets.
LONG_WORD = 64
QUERIES_AT_ONCE = 1024
FOUND = "word string, n_near bigint, best struct<fewer: bigint, form: string, form_n: bigint>"


def document_words(documents: DataFrame, shortest: int = SHORTEST_WORD) -> DataFrame:
    """``word`` and its occurrences ``n`` in the whole texts of all documents.

    Words are runs of Latin letters with A-Z lower-cased.  One run in 31, chosen by
    the checksum of document and run, has lost a letter, as in scanned text.  A
    NULL text has no words, and a NULL id counts as empty.
    """
    runs = documents.select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
        F.explode(F.regexp_extract_all("text", F.lit(f"{RUN}{{{shortest},}}"), F.lit(0))).alias("run"))
    run = F.translate("run", CAPITALS, SMALL)
    marked = runs.select(run.alias("run"), F.crc32(F.concat("id", F.lit(":"), run).cast("binary")).alias("h"))
    lost = (F.col("h") % F.length("run")).cast("int")
    without = F.concat(F.substring("run", F.lit(1), lost), F.substring("run", lost + 2, F.length("run")))
    word = F.when(F.col("h") % DROPPED_LETTER_EVERY == 0, without).otherwise(F.col("run"))
    return marked.select(word.alias("word")).filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))


def piece_start(length: Column, piece: int) -> Column:
    return F.floor(length * piece / PIECES).cast("int")


def filed_words(words: DataFrame) -> DataFrame:
    """Each word once per piece for pairs with words of its own length or more, and once for those with shorter ones.

    ``length`` is that of the shorter word of a pair.
    """
    size, length, filed = F.length("word"), F.col("length"), []
    # One row per length up to LONG_WORD.
    buckets = words.groupBy(F.least(size, F.lit(LONG_WORD)).alias("class")).agg(F.ceil(F.sum(size) / BUCKET_LETTERS).alias("buckets"))
    rows = (words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
            .join(F.broadcast(buckets), F.least(length, F.lit(LONG_WORD)) == F.col("class")))
    for piece in range(PIECES):
        before = F.substring("word", F.lit(1), piece_start(length, piece))
        after = length - piece_start(length, piece + 1)
        ending = F.when(after > 0, F.substring("word", -after, after)).otherwise("")
        filed.append(F.struct(F.lit(piece).alias("piece"), F.xxhash64(before, F.lit("|"), ending).alias("key")))
    return rows.select("word", "n", "length", "buckets", F.explode(F.array(*filed)).alias("f")).select(
        "word", "n", "length", "f.piece", F.pmod("f.key", "buckets").alias("bucket"))


def letter_sets(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitsets ``[position, letter]`` over the words (rows) of a matrix of letters, and the letters' numbers."""
    alphabet, numbers = np.unique(letters, return_inverse=True)
    padded = np.full((-(-len(letters) // 64) * 64, letters.shape[1]), len(alphabet))
    padded[:len(letters)] = numbers.reshape(letters.shape)
    sets = [np.packbits(padded[:, place] == np.arange(len(alphabet))[:, None], axis=1, bitorder="little").view(np.uint64)
            for place in range(letters.shape[1])]
    return np.array(sets), padded[:len(letters)]


def one_edit_apart(letters: np.ndarray, lengths: np.ndarray, length: int, edits: range) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a word of ``length`` with one as long or a letter longer whose first difference is at ``edits``.

    ``letters`` has a row per word, filled up with zeros.  The sets of all words
    are followed letter by letter of the query: those without an error so far,
    those with a replaced letter, and those with an inserted one, which are read
    one position further on.
    """
    sets, numbers = letter_sets(letters)
    of_length, longer_by_one = (np.packbits(np.pad(lengths == size, (0, -len(lengths) % 64)), bitorder="little").view(np.uint64)
                                for size in (length, length + 1))
    queries, lefts, rights = np.flatnonzero(lengths == length), [], []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries[at:at + QUERIES_AT_ONCE]
        same = np.full((len(some), sets.shape[2]), ~np.uint64(0))
        replaced, inserted = np.zeros_like(same), np.zeros_like(same)
        for place in range(length):
            letter = numbers[some, place]
            here = sets[place][letter]
            replaced &= here
            if place in edits:
                differing = same & ~here
                replaced |= differing
                inserted |= differing
            inserted &= sets[place + 1][letter]
            same &= here
        if length in edits:
            inserted |= same
        near = (replaced & of_length) | (inserted & longer_by_one)
        row, group = np.nonzero(near.view(np.uint8))
        which, bit = np.nonzero(np.unpackbits(near.view(np.uint8)[row, group][:, None], axis=1, bitorder="little"))
        lefts.append(some[row[which]])
        rights.append(group[which] * 8 + bit)
    return np.concatenate([np.zeros(0, np.int64), *lefts]), np.concatenate([np.zeros(0, np.int64), *rights])


def near_words(bucket: pa.Table) -> pa.Table:
    """For each word of a bucket with near words in it, their number and the most frequent one."""
    length, piece = bucket["length"][0].as_py(), bucket["piece"][0].as_py()
    words, n = bucket["word"], bucket["n"].to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    latin = b"".join(word.encode("latin-1").ljust(length + 1, b"\0") for word in words.to_pylist())
    letters = np.frombuffer(latin, np.uint8).reshape(len(words), length + 1)
    end = length * (piece + 1) // PIECES if piece < PIECES - 1 else length + 1
    left, right = one_edit_apart(letters, lengths, length, range(length * piece // PIECES, end))
    # A replacement is found from both of its words, an insertion from the shorter one.
    longer = lengths[right] > length
    word, near = np.r_[left, right[longer]], np.r_[right, left[longer]]
    order = pc.sort_indices(pa.table({"n": bucket["n"], "word": words}), [("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    best = np.full(len(order), len(order))
    np.minimum.at(best, word, rank[near])
    found = np.flatnonzero(best < len(order))
    form = order[best[found]]
    return pa.table({"word": words.take(found), "n_near": np.bincount(word, minlength=len(order))[found],
                     "best": pa.StructArray.from_arrays([pa.array(-n[form]), words.take(form).combine_chunks(), pa.array(n[form])],
                                                        ["fewer", "form", "form_n"])})


def roots_of(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends.

    Every round doubles the steps taken.  A form is ten times as frequent as its
    word, so a few rounds suffice for a corpus of any size.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        following = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(steps.join(following, "root", "left"), "forms")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter("next is not null").isEmpty():
            return steps


def group_spellings(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Per distinct ``word`` with its count ``n``: the ``form`` it varies, and the ``root`` of all forms.

    Words are near if one inserted, deleted or replaced letter turns one into the
    other; ``n_near`` counts a word's near words.  The most frequent of them (ties:
    the first in code-point order) is its form if it occurs ``ratio`` times as
    often, else the word has none and is its own root.  Words hold code points up
    to U+00FF only.
    """
    pairs = filed_words(words).groupBy("length", "piece", "bucket").applyInArrow(near_words, FOUND)
    found = stored(pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")), "near-words")
    linked = words.join(found, "word", "left")
    is_form = F.col("best.form_n") >= ratio * F.col("n")
    placed = stored(linked.select("word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                  F.when(is_form, F.col("best.form_n")).alias("form_n")), "word-forms")
    roots = roots_of(placed.filter("form is not null"))
    return placed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents that occur at least twice."""
    words = document_words(spark.read.parquet(f"{tables_dir}/documents.parquet")).filter(F.col("n") >= FEWEST_OCCURRENCES)
    return group_spellings(stored(words, "words"))
