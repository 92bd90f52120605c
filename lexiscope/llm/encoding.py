"""Encoding texts with a tokenizer file, one cached segment at a time.

Most words of a corpus repeat, so a worker keeps the ids of every segment
between two spaces and encodes only segments it has not met.  The ids are
exactly those the ``tokenizers`` library gives for the whole text: for the two
layouts below no pre-token ever reaches across a space between two visible
characters.  A tokenizer of any other layout encodes whole texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_CACHED = 1_000_000
MAX_CACHED_LENGTH = 64
ROWS_AT_ONCE, BYTES_AT_ONCE = 256, 1 << 22
# After a letter, a run of these is a pre-token of its own.
CLOSING_MARKS = ".,!?;:$%&*#"

# Spaces between two visible characters: the places where a text may be cut.
INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
INNER_LINE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")
# Letters up to here have had their class and case since Unicode 1.1.
LAST_LATIN = "ɏ"


class UnsafeCut(Exception):
    """A segment that touches further white space, so its text needs the careful split."""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON: a vocabulary of fixed size, small enough to send to every task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def is_latin_word(segment: str) -> bool:
    return segment.isalpha() and (segment.isascii() or max(segment) <= LAST_LATIN)


class Segments(dict):
    """Segment -> ``pack(ids)``, filled on demand and emptied when it is full."""

    def __init__(self, encoder: TextEncoder, lead: str):
        super().__init__()
        self.encoder, self.lead = encoder, lead

    def __missing__(self, segment: str):
        encoder = self.encoder
        word = segment.rstrip(CLOSING_MARKS)
        if encoder.spaced and self.lead and (not segment or segment[0].isspace() or segment[-1].isspace()):
            raise UnsafeCut
        line, *following = INNER_LINE_BREAK.split(segment)
        if word != segment and is_latin_word(word):
            packed = self[word] + encoder.bare[segment[len(word):]]
        elif following:
            # Line breaks and lines by turns; no line here holds a further inner break.
            parts = [self[line], *(part for next_line in following for part in (encoder.bare["\n"], encoder.bare[next_line]))]
            packed = b"".join(parts) if isinstance(parts[0], bytes) else sum(parts)
        elif encoder.dropped and segment != segment.lower() and is_latin_word(segment.lower()):
            packed = self[segment.lower()]
        elif is_latin_word(segment) and (not encoder.dropped or segment == segment.lower()):
            packed = encoder.pack(encoder.word_ids(self.lead + segment))
        else:
            packed = encoder.pack(encoder.library_ids(self.lead + segment))
        if len(segment) <= MAX_CACHED_LENGTH:
            if len(self) >= MAX_CACHED:
                self.clear()
            self[segment] = packed
        return packed


class TextEncoder:
    """Whole texts to packed ids; ``pack`` turns a list of ids into something that adds up.

    ``ids_to_bytes`` gives little-endian 32-bit ids, ``len`` gives counts.
    """

    def __init__(self, tokenizer_json: str, pack: Callable):
        self.tokenizer, self.pack = Tokenizer.from_str(tokenizer_json), pack
        self.zero = pack([])
        layout = json.loads(tokenizer_json)
        before, after = layout.get("normalizer"), layout.get("pre_tokenizer") or {}
        plain = not layout.get("truncation") and not layout.get("padding") and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in layout["added_tokens"])
        # Byte-level with its own pattern: a word carries the space before it.
        self.spaced = plain and before is None and after.get("type") == "ByteLevel" \
            and after["use_regex"] and not after["add_prefix_space"]
        # Lower-cased words with the white space between them dropped.
        steps = [s["type"] for s in (before or {}).get("normalizers", [])]
        parts = after.get("pretokenizers", [{}])
        self.dropped = plain and steps == ["NFC", "Replace", "Lowercase"] and parts[0].get("type") == "Split" \
            and parts[0]["behavior"] == "Removed" and parts[0]["invert"]
        self.letters = byte_letters()
        self.bare = Segments(self, "")
        self.led = Segments(self, " ") if self.spaced else self.bare

    def library_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def word_ids(self, word: str) -> list[int]:
        """One Latin word, which is a single pre-token, straight through the library's merges."""
        seen = word.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.tokenizer.model.tokenize(seen)]

    def __call__(self, text: str | None):
        if not text:
            return self.zero
        if not (self.spaced or self.dropped):
            return self.pack(self.library_ids(text))
        try:
            first, *rest = text.split(" ")
            return self.joined(first, map(self.led.__getitem__, rest))
        except UnsafeCut:
            first, *rest = INNER_SPACE.split(text)
            return self.joined(first, map(self.careful, rest))

    def careful(self, segment: str):
        """A segment after a safe cut, which may hold white space at the end of the text."""
        return self.pack(self.library_ids(" " + segment)) if segment[-1].isspace() else self.led[segment]

    def joined(self, first: str, rest: Iterator):
        packed = self.bare[first] if first else self.zero
        return packed + b"".join(rest) if isinstance(packed, bytes) else packed + sum(rest)


def ids_to_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def sole_cache(cache: dict) -> None:
    """Empties the caches that other jobs left in this worker process, which Spark uses again and again."""
    for other in KEPT_CACHES:
        if other is not cache:
            other.clear()
    KEPT_CACHES[:] = [cache]


def encoder_in_worker(tokenizer_json: str, pack: Callable) -> TextEncoder:
    """The worker process's encoder, kept from task to task."""
    sole_cache(ENCODERS)
    key = (hash(tokenizer_json), pack)
    if key not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[key] = TextEncoder(tokenizer_json, pack)
    return ENCODERS[key]


ENCODERS: dict[tuple, TextEncoder] = {}
KEPT_CACHES: list[dict] = []


def small_slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows and few bytes of text, so that little of it is Python strings at a time."""
    for batch in batches:
        texts = [column for column in batch.columns if pa.types.is_string(column.type) or pa.types.is_binary(column.type)]
        ends = np.cumsum(sum((pc.fill_null(pc.binary_length(t), 0).to_numpy(zero_copy_only=False).astype(np.int64) for t in texts),
                             np.zeros(batch.num_rows, np.int64)))
        at = 0
        while at < batch.num_rows:
            full = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BYTES_AT_ONCE, "right"))
            stop = min(max(full, at + 1), at + rows)
            yield batch.slice(at, stop - at)
            at = stop
