"""Token counts of whole texts through a two-tier lookup of segment lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.encoding import (
    TextEncoder,
    UnsafeCut,
    encoder_in_worker,
    read_tokenizer,
    small_slices,
    tokenizer_path,
)

FREQUENT_SEGMENTS = 16_384
TRACKED_SEGMENTS = 200_000
TOKEN_LIMIT = 1024


def merged_counts(left: Counter, right: Counter) -> Counter:
    """Two bounded summaries as one of the same bound."""
    return Counter(dict((left + right).most_common(FREQUENT_SEGMENTS)))


def summary_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the partition's most frequent segments and their counts."""
    seen: Counter = Counter()
    for batch in small_slices(batches):
        for text in batch.column(0).to_pylist():
            if text:
                seen.update(text.split(" ")[1:])
        if len(seen) > 2 * TRACKED_SEGMENTS:
            seen = Counter(dict(seen.most_common(TRACKED_SEGMENTS)))
    top = seen.most_common(FREQUENT_SEGMENTS)
    yield pa.RecordBatch.from_pydict({"segments": pa.array([[s for s, _ in top]], pa.list_(pa.string())),
                                      "counts": pa.array([[n for _, n in top]], pa.list_(pa.int64()))})


def frequent_lengths(texts: DataFrame, tokenizer_json: str) -> dict[str, int]:
    """Token counts of the corpus's most frequent segments: a table of at most FREQUENT_SEGMENTS entries.

    Every text is counted.  Partitions send summaries of fixed size, which meet
    in a tree of merges, so neither a segment shuffle nor a full count reaches
    the driver.  The table only saves time: any other would give the same counts.
    """
    summaries = texts.mapInArrow(summary_of, "segments array<string>, counts array<bigint>")
    merged = summaries.rdd.map(lambda r: Counter(dict(zip(r.segments, r.counts, strict=True)))).treeReduce(merged_counts) \
        if not texts.isEmpty() else Counter()
    encoder = TextEncoder(tokenizer_json, len)
    lengths = {}
    for segment in merged:
        try:
            lengths[segment] = encoder.led[segment]
        except UnsafeCut:
            continue
    return lengths


def count_tokens(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    Counts equal those of the ``tokenizers`` library without added begin or end
    tokens.  The first tier is a broadcast table of frequent segment lengths, the
    second each worker's cache of what it has encoded.  A NULL text counts as
    empty: 0 bytes, 0 tokens.  Repeated rows and NULL ids are kept as they are;
    other columns of the input are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    tokenizer_json = read_tokenizer(tokenizer_file)
    tables = spark.sparkContext.broadcast((tokenizer_json, frequent_lengths(rows.select("text"), tokenizer_json)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequent = tables.value
        encoder = encoder_in_worker(model, len)
        encoder.led.update(frequent)
        for batch in small_slices(batches):
            texts = batch.column(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 pa.array([encoder(text) for text in texts.to_pylist()], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 1,024 tokens."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    counts = count_tokens(documents, tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
