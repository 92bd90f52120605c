"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts, for every language, how often its texts hold each n-gram
bucket.  The log probabilities form one matrix, a row per language, that is
sent to every task; a text's scores are sums of the matrix columns it hits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.encoding import small_slices
from lexiscope.llm.quality import SUMS, added_sums, blocks_of

LONGEST_GRAM = 3
# The matrix holds at most MOST_CELLS numbers: with very many languages each gets fewer buckets.
MOST_BUCKETS, MOST_CELLS = 1 << 15, 1 << 22
CELLS_PER_BLOCK = 1 << 10
CHARACTERS_AT_ONCE = 1 << 20
SMOOTHING = 0.1
UNKNOWN = "und"
HELD_OUT_REMAINDER = 1
# One odd factor per place in an n-gram, and a final one that spreads the bits.
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
SPREAD = np.uint32(0x27D4EB2F)


class Model(NamedTuple):
    languages: list[str]
    log_probabilities: np.ndarray
    log_priors: np.ndarray


@cache
def letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    return np.array([code if chr(code).isalpha() else 0 for code in range(sys.maxunicode + 1)], np.uint32)


def gram_buckets(texts: list[str | None], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Part by part, the buckets of all n-grams of 1 to LONGEST_GRAM letters and the texts they are from.

    Case is ignored.  What lies between two words counts as one blank, which
    belongs to the n-grams on either side.
    """
    padded = [f" {(text or '').lower()} " for text in texts]
    ends, joined = np.cumsum([len(text) for text in padded]), "".join(padded)
    for at in range(0, len(joined), CHARACTERS_AT_ONCE):
        before = max(0, at - LONGEST_GRAM + 1)
        codes = letters()[np.frombuffer(joined[before:at + CHARACTERS_AT_ONCE].encode("utf-32-le", "replace"), np.uint32)]
        next_text = np.bincount(ends[(ends > before) & (ends < before + len(codes))] - before, minlength=len(codes))
        owner = np.cumsum(next_text) + np.searchsorted(ends, before, "right")
        blank = codes == 0
        # Two blanks in a row belong to no n-gram, so none reaches into the next text either.
        unusable, hashes = blank, np.zeros(len(codes), np.uint32)
        for n in range(1, min(LONGEST_GRAM, len(codes)) + 1):
            last = slice(n - 1, None)
            hashes = hashes[:len(codes) - n + 1] + (codes[last] + np.uint32(n)) * FACTORS[n - 1]
            if n == 2:
                unusable = blank[:-1] & blank[1:]
            elif n > 2:
                unusable = unusable[:-1] | (blank[n - 2:-1] & blank[last])
            # An n-gram that ends before this part was found in the one before.
            fresh = slice(max(0, at - before - n + 1), None)
            usable = ~unusable[fresh]
            found = hashes[fresh][usable]
            yield ((found ^ (found >> np.uint32(15))) * SPREAD >> np.uint32(8)) % np.uint32(buckets), owner[last][fresh][usable]


def gram_counts(texts: DataFrame, languages: list[str], buckets: int) -> np.ndarray:
    """For every language, how often the ``text`` of its rows holds each bucket.

    The executors add up the counts; the driver gets each block of them once.
    """
    numbers, cells = {language: i for i, language in enumerate(languages)}, len(languages) * buckets

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(-(-cells // CELLS_PER_BLOCK) * CELLS_PER_BLOCK)
        for batch in small_slices(batches):
            rows = np.array([numbers[language] for language in batch.column(1).to_pylist()])
            for found, owners in gram_buckets(batch.column(0).to_pylist(), buckets):
                counts += np.bincount(rows[owners] * buckets + found.astype(np.int64), minlength=len(counts))
        blocks = counts.reshape(-1, CELLS_PER_BLOCK)
        yield blocks_of({int(block): blocks[block] for block in np.flatnonzero(blocks.any(axis=1))})

    totals = np.zeros((-(-cells // CELLS_PER_BLOCK), CELLS_PER_BLOCK))
    for row in texts.select("text", "lang").mapInArrow(counted, SUMS).repartition("block").mapInArrow(added_sums, SUMS).collect():
        totals[row.block] = np.frombuffer(row.sums)
    return totals.ravel()[:cells].reshape(len(languages), buckets)


def fit_languages(labelled: DataFrame) -> Model | None:
    """Learns from every row of ``text`` and ``lang``; None if no row has both."""
    rows = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    # One row per language.
    sizes = rows.groupBy("lang").count().orderBy("lang").collect()
    if not sizes:
        return None
    languages = [r.lang for r in sizes]
    buckets = max(1, min(MOST_BUCKETS, MOST_CELLS // len(languages)))
    counts = gram_counts(rows, languages, buckets) + SMOOTHING
    priors = np.array([r["count"] for r in sizes], float)
    return Model(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32), np.log(priors / priors.sum()))


def predict_languages(documents: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the prediction's probability under the model.

    A text that is NULL or has no letter gives ``und`` with score 0, and so does
    every text without a model.  Repeated rows get equal results; other columns
    are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        buckets = m.log_probabilities.shape[1]
        for batch in small_slices(batches):
            sums, grams = np.tile(m.log_priors, (batch.num_rows, 1)), np.zeros(batch.num_rows, np.int64)
            for found, owners in gram_buckets(batch.column(1).to_pylist(), buckets):
                starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]][:len(owners)])
                if len(starts):
                    for language, log_probability in enumerate(m.log_probabilities):
                        sums[owners[starts], language] += np.add.reduceat(log_probability[found], starts, dtype=np.float64)
                    grams += np.bincount(owners, minlength=batch.num_rows)
            best = sums.argmax(axis=1)
            names = [m.languages[i] if n else UNKNOWN for i, n in zip(best, grams, strict=True)]
            scores = np.where(grams > 0, 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1), 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(predicted, "doc_id bigint, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents whose languages are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == HELD_OUT_REMAINDER, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the texts of two thirds of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_languages(documents.filter(~is_held_out(F.col("doc_id"))))
    return predict_languages(documents, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
