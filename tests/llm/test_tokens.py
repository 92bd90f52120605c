"""Token counts, packing and token files against the tokenizers library itself."""

from __future__ import annotations

import random
import struct

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexiscope.llm import encoding, packing, token_counts, token_files

# Made-up texts: white space of every kind, marks, special strings, half characters and a very long word.
TEXTS = [None, "", " ", "a", "a  b", " The end. ", "x \n y\r\n", "İst ΑΣ é é", "<|endoftext|> a <|ENDOFTEXT|>", "don't 12½...", "a\x1cb\xa0c",
         "\n".join(f"w{i % 700}" for i in range(100_000)), "wort " * 3000, "x" * 5000, "same text", "same text"]
PIECES = [" ", "  ", "\n", "a", "The", "the.", "x,", "'s", "'S", "12", "...", "!?", "\t", "́", "ß", "中文", "😀", "_", "<|endoftext|>", "..a"]


def ids_of(name, text):
    return Tokenizer.from_file(encoding.tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_tokens string").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_ids_equal_the_librarys(name):
    encode, chance = encoding.TextEncoder(encoding.read_tokenizer(encoding.tokenizer_path(name)), encoding.ids_to_bytes), random.Random(1)
    texts = ["".join(chance.choices(PIECES, k=chance.randint(0, 9))) for _ in range(3000)]
    for text in TEXTS + texts:
        expected = encode.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert encode(text) == encoding.ids_to_bytes(expected), text


def test_counts(documents):
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents, encoding.tokenizer_path("byte_bpe_50k.json")).collect()}
    assert found == {i: (len((t or "").encode()), len(ids_of("byte_bpe_50k.json", t))) for i, t in enumerate(TEXTS)}
    assert token_counts.count_tokens(documents.limit(0), encoding.tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_every_token_is_packed_once(documents):
    rows = packing.pack_documents(documents, encoding.tokenizer_path("byte_bpe_50k.json"), sequence_tokens=64).collect()
    sequences, texts = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
        texts.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    for pieces in sequences.values():
        ends = [a + b for a, b in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    for i, text in enumerate(TEXTS):
        assert b"".join(ids for _, ids in sorted(texts[i])) == encoding.ids_to_bytes([*ids_of("byte_bpe_50k.json", text), 1])
    assert packing.pack_documents(documents.limit(0), encoding.tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_sizes_that_do_not_combine_leave_little_padding():
    pieces = [packing.Piece(i, 0, b"\0\0\0\0" * 1100, 1100) for i in range(200)]
    bins = packing.fill_gaps(packing.first_fit_decreasing(pieces, 2048), 2048)
    sizes = [sum(p.size for p in b) for b in bins]
    assert sum(sizes) == 220_000 and max(sizes) <= 2048 and len(bins) <= 220_000 / 2048 * 1.01 + 1


def test_any_token_is_read_directly():
    ids = np.random.default_rng(0).choice([0, 1, 255, 256, 49_407, 70_000, 2**32 - 1], 5000)
    levels = token_files.encode_levels(ids)
    assert token_files.decode_levels(levels).tolist() == ids.tolist()
    assert [token_files.token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_token_files_round_trip(spark, documents, tmp_path):
    token_files.write_token_files(documents, encoding.tokenizer_path("word_bpe_49k.json"), f"{tmp_path}/ids")
    rows, start = sorted(token_files.read_token_files(spark, f"{tmp_path}/ids").collect()), 0
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    for r in rows:
        expected = [*ids_of("word_bpe_49k.json", TEXTS[r.doc_id]), 1]
        assert (r.start, bytes(r.ids)) == (start, struct.pack(f"<{len(expected)}I", *expected))
        start += len(expected)
    places = [(i, n) for i in range(len(TEXTS)) for n in (0, 2, 70, -1)]
    ids = {i: [*ids_of("word_bpe_49k.json", text), 1] for i, text in enumerate(TEXTS)}
    tokens = token_files.read_tokens(spark, f"{tmp_path}/ids", spark.createDataFrame(places * 2, "doc_id bigint, position bigint")).collect()
    assert sorted(map(tuple, tokens)) == sorted((i, n, ids[i][n]) for i, n in places if 0 <= n < len(ids[i]))
    token_files.write_token_files(documents.limit(0), encoding.tokenizer_path("word_bpe_49k.json"), f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
