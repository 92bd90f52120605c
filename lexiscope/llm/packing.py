"""Packing documents into training sequences of a fixed number of tokens.

Documents are dealt into random groups.  Each group cuts off every full
sequence and packs the rests first-fit decreasing, finding the first sequence
with room in a tournament tree over the free space.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.encoding import encoder_in_worker, ids_to_bytes, read_tokenizer, small_slices, tokenizer_path

SEQUENCE_TOKENS = 2048
END_ID = 1
DOCUMENTS_PER_GROUP = 4096
# A gap below this stays padding: filling it would cut a document for under 1 % of a sequence.
SMALLEST_FILLED_GAP = 16
ID_BYTES = 4
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Piece(NamedTuple):
    """``ids`` (little-endian, 32 bits each) of a document from its token ``start`` on."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def size(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, size: int) -> tuple[Piece, Piece]:
        at = size * ID_BYTES
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + size, ids=self.ids[at:])


class FreeSpace:
    """A tournament tree: each node knows the most free space among the bins below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def take_first(self, size: int) -> int:
        """The first bin with room for ``size``, which is then taken from it."""
        most, node = self.most, 1
        while node < self.leaves:
            node = 2 * node if most[2 * node] >= size else 2 * node + 1
        most[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def first_fit_decreasing(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    space, bins = FreeSpace(len(pieces), capacity), []
    for piece in sorted(pieces, key=lambda p: (-p.size, p.doc_id is None, p.doc_id, p.start)):
        at = space.take_first(piece.size)
        if at == len(bins):
            bins.append([])
        bins[at].append(piece)
    return bins


def fill_gaps(bins: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Pours the emptiest bins into the widest gaps of the others, cutting pieces where needed.

    Only sizes that do not combine leave such gaps, for instance many copies of
    a document a little longer than half a sequence.
    """
    bins = sorted(bins, key=lambda b: sum(p.size for p in b))
    free = [capacity - sum(p.size for p in b) for b in bins]
    giver, taker = 0, 1
    while taker < len(bins) and free[taker] >= SMALLEST_FILLED_GAP:
        piece = bins[giver].pop()
        part, rest = piece.cut(min(piece.size, free[taker]))
        bins[taker].append(part)
        free[taker] -= part.size
        free[giver] += part.size
        if rest.size:
            bins[giver].append(rest)
        if not bins[giver]:
            giver += 1
        if free[taker] < SMALLEST_FILLED_GAP or giver == taker:
            taker += 1
    return [b for b in bins if b]


def pack_documents(documents: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID, seed: int = 0) -> DataFrame:
    """Every document's tokens, then ``end_id``, as pieces of sequences of at most ``sequence_tokens``.

    Returns a row per piece: ``doc_id``, ``start`` (its document's tokens before
    it), ``ids`` (little-endian 32-bit ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` within the sequence.  Each token lies in exactly one piece.  An
    empty or NULL text is a document of the end token alone; repeated rows and
    NULL ids are packed as documents of their own.  Equal input packs equally.
    """
    model = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text"))
    groups = -(-max(1, rows.count()) // DOCUMENTS_PER_GROUP)
    dealt = rows.repartition(groups, F.xxhash64("doc_id", F.lit(seed))).sortWithinPartitions("doc_id", F.xxhash64("text"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_in_worker(model.value, ids_to_bytes)
        end, following = ids_to_bytes([end_id]), TaskContext.get().partitionId() << 32
        rests: list[Piece] = []

        def rows_of(bins: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal following
            found = []
            for pieces in bins:
                offset = 0
                for piece in pieces:
                    found.append((*piece, following, offset))
                    offset += piece.size
                following += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*found, strict=True) if found else [[]] * 6, PIECES, strict=True)],
                schema=PIECES)

        for batch in small_slices(batches):
            full = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encode(text) + end
                piece = Piece(doc_id, 0, ids, len(ids) // ID_BYTES)
                while piece.size >= sequence_tokens:
                    whole, piece = piece.cut(sequence_tokens)
                    full.append([whole])
                if piece.size:
                    rests.append(piece)
            yield rows_of(full)
        bins = fill_gaps(first_fit_decreasing(rests, sequence_tokens), sequence_tokens)
        for at in range(0, len(bins), 512):
            yield rows_of(bins[at:at + 512])

    return dealt.mapInArrow(packed, "doc_id bigint, start bigint, ids binary, doc_tokens bigint, "
                                    "sequence_id bigint, offset bigint")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: where each piece lies, and its checksum."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = pack_documents(documents, tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / ID_BYTES).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
