"""A quality classifier on random-indexing word vectors.

Every word starts from a sparse random vector and gathers those of its
neighbours, so words used alike point alike.  A document is the mean of its
word vectors and of the vectors of its word forms (case, digits, marks).  A
network of two layers scores it, and a temperature fitted on documents set
aside makes the score a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.encoding import small_slices, sole_cache
from lexiscope.session import new_output_dir

# Labelled documents the classifier is fitted on, at most.
TRAINING_DOCUMENTS = 8000
TRAINING_PARTS = 6
WORD_ROWS, FORM_ROWS, DIMENSIONS = 16_384, 512, 48
NEIGHBOUR_DISTANCE = 2
# Sums travel in blocks of a few word rows, so that many tasks can add them up.
ROWS_PER_BLOCK = 16
PAIRS_AT_ONCE = 1 << 18
SUMS = "block bigint, sums binary"
HIDDEN, EPOCHS, BATCH, LEARNING_RATE, DECAY = 32, 60, 128, 0.003, 1e-4
MAX_CACHED = 500_000
ACCEPTED_SCORE = 0.7
HELD_OUT_REMAINDER = 2
MARKS = re.compile(r"[\w\s]+")


class Model(NamedTuple):
    words: np.ndarray
    forms: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float


def sparse_vectors(rows: int, seed: int) -> np.ndarray:
    """Random unit vectors with one component in eight other than zero."""
    random = np.random.default_rng(seed)
    chosen = random.random((rows, DIMENSIONS)).argsort(axis=1)[:, :DIMENSIONS // 8]
    vectors = np.zeros((rows, DIMENSIONS), np.float32)
    np.put_along_axis(vectors, chosen, random.choice([-1.0, 1.0], chosen.shape) / np.sqrt(DIMENSIONS // 8), axis=1)
    return vectors


def form_of(word: str) -> str:
    """Case and marks of a word: ``a``, ``A`` or ``AA``, then up to three marks."""
    case = "a" if word.islower() else "AA" if word.isupper() and len(word) > 2 else "A" if word[:1].isupper() else "0"
    return case + MARKS.sub("", word)[:3]


class Rows(dict):
    """Word -> its row in the word table and its row in the form table, as one number."""

    def __missing__(self, word: str) -> int:
        core = word.strip("\"'.,;:!?()[]#$%&*").lower()
        row = zlib.crc32(core.encode()) % WORD_ROWS * FORM_ROWS + zlib.crc32(form_of(word).encode()) % FORM_ROWS
        if len(self) >= MAX_CACHED:
            self.clear()
        self[word] = row
        return row


ROWS = Rows()


def word_rows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word rows and form rows of all texts end to end, and each text's number of words."""
    split = [(text or "").split() for text in texts]
    rows = np.array([ROWS[word] for words in split for word in words], np.int64)
    return rows // FORM_ROWS, rows % FORM_ROWS, np.array([len(words) for words in split])


def means(vectors: np.ndarray, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    pooled = np.zeros((len(lengths), DIMENSIONS))
    filled = lengths > 0
    if filled.any():
        starts = (np.cumsum(lengths) - lengths)[filled]
        pooled[filled] = np.add.reduceat(vectors[rows], starts, axis=0) / lengths[filled, None]
    return pooled


def pooled_features(texts: list[str | None], words: np.ndarray, forms: np.ndarray) -> np.ndarray:
    """A row per text: both means, their lengths, the share of words that repeat the one before, and the log of its words."""
    word, form, lengths = word_rows(texts)
    by_word, by_form = means(words, word, lengths), means(forms, form, lengths)
    text = np.repeat(np.arange(len(lengths)), lengths)
    again = (word[1:] == word[:-1]) & (text[1:] == text[:-1])
    repeats = np.bincount(text[1:][again], minlength=len(lengths)) / np.maximum(lengths, 1)
    return np.hstack([by_word, by_form, np.linalg.norm(by_word, axis=1, keepdims=True),
                      np.linalg.norm(by_form, axis=1, keepdims=True), repeats[:, None], np.log1p(lengths)[:, None]])


def blocks_of(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                      ["block", "sums"])


def neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word row, the sum of the signs in the sparse vectors of the words around it.

    Sums of signs are whole numbers, so they are the same in whatever order texts are read.
    """
    sparse, sums = sparse_vectors(WORD_ROWS, 0), np.zeros(WORD_ROWS * DIMENSIONS)
    places = np.nonzero(sparse)[1].reshape(WORD_ROWS, -1)
    signs = np.sign(np.take_along_axis(sparse, places, axis=1))
    sole_cache(ROWS)
    for batch in small_slices(batches):
        rows, _, lengths = word_rows(batch.column(0).to_pylist())
        text = np.repeat(np.arange(len(lengths)), lengths)
        for distance in range(1, NEIGHBOUR_DISTANCE + 1):
            near = text[distance:] == text[:-distance]
            left, right = rows[:-distance][near], rows[distance:][near]
            for word, other in ((left, right), (right, left)):
                for at in range(0, len(word), PAIRS_AT_ONCE):
                    some = other[at:at + PAIRS_AT_ONCE]
                    cells = word[at:at + PAIRS_AT_ONCE, None] * DIMENSIONS + places[some]
                    sums += np.bincount(cells.ravel(), signs[some].ravel(), len(sums))
    blocks = sums.reshape(-1, ROWS_PER_BLOCK * DIMENSIONS)
    yield blocks_of({int(block): blocks[block] for block in np.flatnonzero(blocks.any(axis=1))})


def added_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the sums of each block."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            total[block] = total.get(block, 0) + np.frombuffer(sums.as_buffer())
    yield blocks_of(total)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The vector of every word row, from the neighbours its words have in all of ``texts``.

    The executors add up the sums; the driver gets each block once, whatever the number of texts.
    """
    sums = np.zeros((WORD_ROWS // ROWS_PER_BLOCK, ROWS_PER_BLOCK * DIMENSIONS))
    for row in texts.select("text").mapInArrow(neighbour_sums, SUMS).repartition("block").mapInArrow(added_sums, SUMS).collect():
        sums[row.block] = np.frombuffer(row.sums)
    words = sparse_vectors(WORD_ROWS, 0) + sums.reshape(WORD_ROWS, DIMENSIONS) / np.sqrt(DIMENSIONS // 8)
    return (words / np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1)).astype(np.float32)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Two layers trained by Adam on the log loss."""
    random = np.random.default_rng(seed)
    weights = [random.normal(0, 1 / np.sqrt(features.shape[1]), (features.shape[1], HIDDEN)), np.zeros(HIDDEN),
               random.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        order = random.permutation(len(features))
        for at in range(0, len(order), BATCH):
            x, y = features[order[at:at + BATCH]], labels[order[at:at + BATCH]]
            hidden = np.maximum(x @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y) / len(y)
            back = error[:, None] * weights[2] * (hidden > 0)
            step += 1
            for i, slope in enumerate((x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True))):
                slope = slope + DECAY * weights[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                weights[i] = weights[i] - LEARNING_RATE * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return weights[0], weights[1], weights[2], float(weights[3][0])


def logits(features: np.ndarray, layers: tuple) -> np.ndarray:
    return np.maximum(features @ layers[0] + layers[1], 0) @ layers[2] + layers[3]


def fit_temperature(raw: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the network's output that gives unseen documents the smallest log loss."""
    choices = np.geomspace(0.25, 8, 61)
    losses = [np.logaddexp(0, np.where(labels == 1, -raw, raw) / t).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit_quality(labelled: DataFrame, documents: DataFrame | None = None) -> Model | None:
    """Trains on ``text`` and ``label`` (1 good, 0 bad); None without any labelled row.

    Word vectors come from the ``text`` of all ``documents``, labelled or not, and
    without them from the labelled rows.  The network and its temperature are
    fitted on all of ``labelled``, which ``training_rows`` bounds.
    """
    spark = labelled.sparkSession
    folder = new_output_dir(spark, "quality-sample")
    labelled.select("text", F.col("label").cast("int").alias("label")).repartition(TRAINING_PARTS).write.parquet(folder)
    sample = spark.read.parquet(folder)
    if sample.isEmpty():
        return None
    words, forms = word_vectors(sample if documents is None else documents), sparse_vectors(FORM_ROWS, 1)
    vectors = spark.sparkContext.broadcast((words, forms))

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            features = pooled_features(batch.column(0).to_pylist(), *vectors.value)
            yield pa.RecordBatch.from_arrays([pa.array(list(features), pa.list_(pa.float64())), batch.column(1)], ["features", "label"])

    rows = sorted((r.features, r.label) for r in sample.mapInArrow(pooled, "features array<double>, label int").collect())
    features, labels = np.array([f for f, _ in rows]), np.array([y for _, y in rows], float)
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    features = (features - centre) / scale
    aside = np.random.default_rng(0).random(len(rows)) < 0.2
    if aside.all() or not aside.any():
        aside[:] = False
    layers = fit_network(features[~aside], labels[~aside])
    temperature = fit_temperature(logits(features[aside], layers), labels[aside]) if aside.any() else 1.0
    return Model(words, forms, centre, scale, layers, temperature)


def score_quality(documents: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely good) of every whole text.

    A NULL text is scored as an empty one.  Without a model every score is one half.
    Repeated rows get equal scores; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    if model is None:
        return rows.select("doc_id", F.lit(0.5).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        sole_cache(ROWS)
        for batch in small_slices(batches):
            features = (pooled_features(batch.column(1).to_pylist(), m.words, m.forms) - m.centre) / m.scale
            score = 1 / (1 + np.exp(-np.clip(logits(features, m.layers) / m.temperature, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], ["doc_id", "score"])

    return rows.mapInArrow(scored, "doc_id bigint, score double")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT_REMAINDER


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``label`` of a bounded sample of labelled documents outside the held-out quarter."""
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(TRAINING_DOCUMENTS))
    # Bounded by TRAINING_DOCUMENTS rows of two numbers.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is accepted."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_quality(training_rows(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")), documents)
    return score_quality(documents, model).select(
        "doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
