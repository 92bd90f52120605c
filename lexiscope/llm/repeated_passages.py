"""Removing passages that an earlier document already has, by sorting suffixes bucket by bucket.

A suffix array of a whole corpus takes many times its size.  Here a cover of the
positions comes first: each window of 50 bytes holds one cover sample, the
substring of lowest random rank, and equal windows hold it at the same place.  So
only suffixes around equal samples can match, and these form a bucket.

1. The stretch of text that a sample covers gets a rank, a hash of its bytes.  Long
   ties, stretches that are equal as a whole, are settled by rank and never sorted.
2. The other stretches that share a bucket are sent there with their bytes, and all
   suffixes that start in them are sorted, a bounded number of buckets at a time.
3. A bucket too large for memory is dealt out again, by the hashes of its windows.

A passage that many documents share would fill one bucket.  So each batch of
texts settles its own repeats first and sends one stretch of each to the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.encoding import small_slices
from lexiscope.llm.near_duplicates import mixed, stored
from lexiscope.llm.row_keys import with_row_keys

PASSAGE_BYTES = 50
SAMPLE_BYTES = 20
# Suffixes sorted at a time, and at most those of one piece of a stretch; each takes 50 bytes while it is sorted.
SUFFIXES_AT_ONCE = 1 << 19
SUFFIXES_PER_PIECE = 1 << 12
BASE = 0x9E3779B97F4A7C15
STRETCH = "bucket bigint, rank bigint, doc bigint, start bigint, windows bigint"
PIECE = "bucket bigint, doc bigint, start bigint, windows bigint, bytes binary"


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as long as the longest text so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            for name, factor in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                steps = np.full(max(size, 1 << 20), factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


class Hashes:
    """Hashes of any substring of ``data`` in constant time, from one running sum."""

    def __init__(self, data: np.ndarray):
        up, self.down = Powers.reach(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def of_length(self, size: int) -> np.ndarray:
        return mixed((self.sums[size:] - self.sums[:-size]) * self.down[:len(self.sums) - size])


def lowest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def end_to_end(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, and where each starts, with the end of the last."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return end_to_end([(text or "").encode() for text in column.to_pylist()])


def cover_samples(hashes: Hashes) -> np.ndarray:
    """The sample of every window, as the hash of its bytes."""
    return lowest_within(hashes.of_length(SAMPLE_BYTES), PASSAGE_BYTES - SAMPLE_BYTES + 1)


def numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` things in a row, whose it is and its number there: 2, 1 give 0, 0, 1 and 0, 1, 0."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def dealt(bucket: np.ndarray, rank: np.ndarray, doc: np.ndarray, start: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    """Stretches for their buckets; one that an earlier document of the batch has whole is settled.

    Settled stretches get a negative number of windows and are spread over all tasks.
    """
    key = mixed(bucket.view(np.uint64)) ^ rank.view(np.uint64)
    order = np.lexsort((doc, key))
    firsts = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0]) if len(order) else order
    known = np.zeros(len(order), bool)
    known[order] = doc[order] > np.repeat(doc[order][firsts], np.diff(np.r_[firsts, len(order)]))
    columns = np.where(known, doc + (start >> 12), bucket), np.where(known, 0, rank), doc, start, np.where(known, -windows, windows)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "rank", "doc", "start", "windows"])


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every run of windows with the same cover sample."""
    for batch in small_slices(batches):
        data, bounds = texts_of(batch.column(1))
        if len(data) < PASSAGE_BYTES:
            continue
        hashes = Hashes(data)
        samples = cover_samples(hashes)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(samples)]
        inside = np.arange(len(samples)) + PASSAGE_BYTES <= bounds[text + 1]
        first = np.ones(len(samples), bool)
        first[1:] = (samples[1:] != samples[:-1]) | (text[1:] != text[:-1])
        last = np.ones(len(samples), bool)
        last[:-1] = first[1:] | ~inside[1:]
        starts, ends = np.flatnonzero(first & inside), np.flatnonzero(last & inside) + 1
        yield dealt(samples[starts].view(np.int64), hashes(starts, ends + PASSAGE_BYTES - 1).view(np.int64),
                    batch.column(0).to_numpy()[text[starts]], starts - bounds[text[starts]], ends - starts)


def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads buckets sorted by rank and document; marks stretches that an earlier document has whole.

    Of the others, those alone in their bucket drop out: no other text shares a
    window with them.  What is carried from batch to batch is the last rank's
    first document and, while nothing else is in its bucket, its stretches.
    """
    carried, carried_is_out = None, False
    names = ["doc", "start", "windows", "repeated"]
    for batch in batches:
        known = batch.column(4).to_numpy() < 0
        if known.any():
            passed, batch = batch.filter(pa.array(known)), batch.filter(pa.array(~known))
            yield pa.RecordBatch.from_arrays([passed.column(2), passed.column(3), pa.array(-passed.column(4).to_numpy()),
                                              pa.array(np.ones(passed.num_rows, bool))], names)
        if not batch.num_rows:
            continue
        fresh = 0
        if carried is not None:
            fresh = carried.num_rows if carried_is_out else 0
            batch = pa.Table.from_batches([carried, batch]).combine_chunks().to_batches()[0]
        bucket, rank, doc = (batch.column(i).to_numpy() for i in range(3))
        new_bucket = np.r_[True, bucket[1:] != bucket[:-1]]
        new_rank = new_bucket | np.r_[True, rank[1:] != rank[:-1]]
        ranks = np.flatnonzero(new_rank)
        earliest = np.repeat(doc[ranks], np.diff(np.r_[ranks, len(doc)]))
        number = np.cumsum(new_bucket) - 1
        several = np.bincount(number[ranks]) > 1
        if carried_is_out:
            several[0] = True
        whole = doc > earliest
        tail = number == number[-1]
        waiting = tail & ~whole & (not several[-1])
        out = whole | several[number] & ~waiting
        out[:fresh] = False
        keep = np.flatnonzero(waiting) if waiting.any() else ranks[-1:]
        carried, carried_is_out = batch.take(pa.array(keep)), bool(several[-1])
        chosen = batch.filter(pa.array(out))
        yield pa.RecordBatch.from_arrays([*chosen.columns[2:], pa.array(whole[out])], names)


def in_buckets(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket").sortWithinPartitions("bucket", "rank", "doc", "start").mapInArrow(
        settled, "doc bigint, start bigint, windows bigint, repeated boolean")


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches listed beside a text, for the buckets of their samples."""
    for batch in small_slices(batches):
        data, bounds = texts_of(batch.column(1))
        samples = cover_samples(Hashes(data))
        windows = batch.column(3).flatten().to_numpy()
        stretch, part = numbered(-(-windows // SUFFIXES_PER_PIECE))
        text = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())[stretch]
        start = batch.column(2).flatten().to_numpy()[stretch] + part * SUFFIXES_PER_PIECE
        windows = np.minimum(windows[stretch] - part * SUFFIXES_PER_PIECE, SUFFIXES_PER_PIECE)
        place, whole = start + bounds[text], data.tobytes()
        cuts = [whole[a:b] for a, b in zip(place.tolist(), (place + windows + PASSAGE_BYTES - 1).tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(samples[place].view(np.int64)), pa.array(batch.column(0).to_numpy()[text]), pa.array(start), pa.array(windows), pa.array(cuts, pa.binary())],
            ["bucket", "doc", "start", "windows", "bytes"])


def late_suffixes(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Sorts the suffixes of whole buckets by their first 50 bytes; runs of those that an earlier document has."""
    doc, start, windows = (rows.column(i).to_numpy() for i in (1, 2, 3))
    data, bounds = end_to_end(rows.column(4).to_pylist())
    piece, at = numbered(windows)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, PASSAGE_BYTES)[bounds[piece] + at].view(f"S{PASSAGE_BYTES}").ravel()
    # Rows come in the order of documents, and a stable sort keeps it among equals.
    order = np.argsort(suffixes, kind="stable")
    suffixes, owner = suffixes[order], doc[piece[order]]
    firsts = np.flatnonzero(np.r_[True, suffixes[1:] != suffixes[:-1]])
    late = np.sort(order[owner > np.repeat(owner[firsts], np.diff(np.r_[firsts, len(owner)]))])
    runs = np.flatnonzero(np.r_[True, (np.diff(late) != 1) | (np.diff(piece[late]) != 0)]) if len(late) else late
    head = late[runs]
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[piece[head]]), pa.array(start[piece[head]] + at[head]), pa.array(np.diff(np.r_[runs, len(late)])), pa.nulls(len(head), pa.binary())],
        ["doc", "start", "windows", "bytes"])


def sorted_buckets(batches: Iterator[pa.RecordBatch], suffixes_at_once: int = SUFFIXES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Reads pieces sorted by bucket and document; gives the repeated windows, and the pieces of buckets too large to sort."""
    waiting, overfull = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if waiting is not None:
            batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        bucket = batch.column(0).to_numpy()
        number = np.cumsum(np.r_[False, bucket[1:] != bucket[:-1]])
        sizes = np.bincount(number, batch.column(3).to_numpy()).astype(np.int64)
        large = sizes > suffixes_at_once
        large[0] |= bucket[0] == overfull
        overfull = bucket[-1] if large[-1] else None
        waits = (number == number[-1]) & ~large[-1]
        waiting = batch.filter(pa.array(waits)) if waits.any() else None
        if large.any():
            yield batch.filter(pa.array(large[number])).select(["doc", "start", "windows", "bytes"])
        block = np.where(waits | large[number], -1, ((np.cumsum(sizes) - sizes) // suffixes_at_once)[number])
        for one in np.unique(block[block >= 0]):
            yield late_suffixes(batch.filter(pa.array(block == one)))
    if waiting is not None:
        yield late_suffixes(waiting)


def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every window of the pieces."""
    for batch in small_slices(batches):
        data, bounds = end_to_end(batch.column(3).to_pylist())
        piece, at = numbered(batch.column(2).to_numpy())
        place = bounds[piece] + at
        # Two hashes of 64 bits, as one would confuse some of the windows of a very large corpus.
        bucket, rank = (Hashes(values)(place, place + PASSAGE_BYTES).view(np.int64) for values in (data, mixed(data.astype(np.uint64))))
        yield dealt(bucket, rank, batch.column(0).to_numpy()[piece], batch.column(1).to_numpy()[piece] + at, np.ones(len(at), np.int64))


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text, and the removed spans as starts and ends in bytes."""
    for batch in small_slices(batches):
        kept, spans = [], []
        for text, starts, windows in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
            data, found = (text or "").encode(), []
            for start, count in sorted(zip(starts or [], windows or [], strict=True)):
                end = start + count + PASSAGE_BYTES - 1
                if found and start <= found[-1]["end"]:
                    found[-1]["end"] = max(end, found[-1]["end"])
                else:
                    found.append({"start": start, "end": end})
            edges = [0, *(edge for span in found for edge in span.values()), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if found else data)
            spans.append(found)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["doc", "doc_id", "kept", "spans"])


def cut_rows(keyed: DataFrame) -> DataFrame:
    """``doc`` (the row key), ``doc_id``, ``kept`` and ``spans`` of every row with a ``row_key``."""
    rows = keyed.select(F.col("row_key").alias("doc"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
    texts = rows.select("doc", "text")

    def listed(found: DataFrame) -> DataFrame:
        return found.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))

    first = stored(in_buckets(texts.mapInArrow(stretches, STRETCH)), "stretches")
    partly = texts.join(listed(first.filter("not repeated")), "doc").select("doc", "text", "starts", "windows")
    in_order = partly.mapInArrow(pieces, PIECE).repartition("bucket").sortWithinPartitions("bucket", "doc")
    second = stored(in_order.mapInArrow(sorted_buckets, "doc bigint, start bigint, windows bigint, bytes binary"), "suffixes")
    third = in_buckets(second.filter("bytes is not null").mapInArrow(windows_of, STRETCH))
    repeats = listed(first.filter("repeated").union(third.filter("repeated")).drop("repeated").union(second.filter("bytes is null").drop("bytes")))
    return rows.join(repeats, "doc", "left").select("doc", "doc_id", "text", "starts", "windows").mapInArrow(
        cut, "doc bigint, doc_id bigint, kept binary, spans array<struct<start: bigint, end: bigint>>")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``kept`` (the remaining UTF-8 bytes) and ``spans`` (what was removed).

    A byte goes if a string of 50 bytes that covers it also stands in an earlier
    row.  Rows count in the order of their ids, NULL last; those that share an id
    are texts of their own, in the order of the texts.  Strings are judged on the
    input, not on what is left.  A NULL text is empty.
    """
    return cut_rows(with_row_keys(documents.select("doc_id", "text"))).select("doc_id", "kept", "spans")


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents without repeated passages; those with nothing but white space left go.

    A character cut in half at the edge of a passage goes as a whole.  NULL and
    empty texts have no passages and stay.
    """
    keyed = with_row_keys(documents)
    left = cut_rows(keyed).filter(F.size("spans") > 0).select(F.col("doc").alias("row_key"), F.try_validate_utf8("kept").alias("whole"), F.make_valid_utf8("kept").alias("valid"))
    untouched = left["valid"].isNull()
    text = F.when(untouched, keyed["text"]).otherwise(F.coalesce(left["whole"], F.replace(left["valid"], F.lit("�"), F.lit(""))))
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return (keyed.join(left, keyed["row_key"] == left["row_key"], "left").filter(untouched | (F.trim(text) != ""))
            .select(*(new.get(name, keyed[name]).alias(name) for name in documents.columns)))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a checksum of the rest."""
    found = repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
