"""Packing tokenised documents into sequences of a fixed length, best-two-fit.

A sequence is filled greedily with the longest document that still fits. Then its
shortest document gives way to two that fill the widened gap more tightly, if any do.
"""

from __future__ import annotations

import struct
import unicodedata
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Id that ends every document.
END_ID = 1
#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 600_000
#: Runs of punctuation whose ids a Python worker remembers.
REMEMBERED_MARKS = 10_000
#: Pieces packed together in one task, about.
SHARD_PIECES = 8192

#: Byte-level vocabularies write the bytes that have no visible Latin-1 character as those from 256 on, in order.
_VISIBLE = {byte: 256 + k for k, byte in enumerate([*range(33), *range(127, 161), 173])}


class WordTokenizer(dict):
    """Token ids of texts, for a vocabulary whose tokens never span white space.

    Tokenising is slow and words recur, so the ids of each word are worked out once and
    kept as little-endian bytes. Plain words go straight to the vocabulary's merges; all
    others take the tokenizer's whole path.
    """

    _of_file: dict[str, WordTokenizer] = {}

    def __init__(self, file: str):
        self._tokenizer = Tokenizer.from_file(file)
        self._merges = self._tokenizer.model
        self._marks: dict[str, list[int]] = {}  # of the punctuation after words, which is of few kinds

    @classmethod
    def of(cls, file: str) -> WordTokenizer:
        """The worker's own instance, so that tasks share what it remembers."""
        if file not in cls._of_file:
            cls._of_file[file] = cls(file)
        return cls._of_file[file]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self._ids(word.decode())
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def _ids(self, word: str) -> list[int]:
        stem = word.rstrip(".,!*#$%&|;:?")
        if not (stem.isalpha() and stem.islower() and unicodedata.is_normalized("NFC", stem)):
            return self._whole(word)
        seen = stem if stem.isascii() else stem.encode().decode("latin-1").translate(_VISIBLE)
        ids = [t.id for t in self._merges.tokenize(seen)]
        if marks := word[len(stem) :]:
            if marks not in self._marks:
                if len(self._marks) >= REMEMBERED_MARKS:
                    self._marks.clear()
                self._marks[marks] = self._whole(marks)
            ids += self._marks[marks]
        return ids

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, four little-endian bytes each."""
        raw = (text or "").encode("utf-8", "replace")
        # The vocabulary is lower case; only its special tokens, such as <|endoftext|>, tell case apart.
        words = (raw if b"<|" in raw else raw.lower()).split()
        return b"".join(map(self.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and ``END_ID``, cut every ``max_tokens`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` (of the ids as
    unsigned little-endian 32-bit numbers) and, if asked for, ``ids``. A null or empty text
    is a single ``END_ID``. ``tokenizer_file`` must be readable on every machine.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.of(tokenizer_file)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokenizer.encode(text.as_py()) + struct.pack("<I", END_ID)
                for k, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at : at + 4 * max_tokens]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part), *[np.frombuffer(part, "<i4")] * with_ids))
            columns = list(zip(*rows)) or [()] * (5 + with_ids)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names[: len(columns)])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_two_fit(lengths: np.ndarray, max_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its place there, for lengths from 1 to ``max_tokens``."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=max_tokens + 1)
    following = np.cumsum(left) - left  # the next piece of each length to hand out
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    packed = n = 0
    while packed < len(lengths):
        chosen, gap = [], max_tokens
        while len(fits := np.flatnonzero(left[: gap + 1])):
            chosen.append(int(fits[-1]))
            left[fits[-1]] -= 1
            gap -= chosen[-1]
        if gap:
            room = gap + chosen[-1]  # the last one taken is the shortest
            sizes = np.flatnonzero(left[:room])
            if len(sizes):
                partner = np.searchsorted(sizes, np.minimum(room - sizes, sizes), "right") - 1
                partner -= (partner == np.arange(len(sizes))) & (left[sizes] < 2)
                sums = np.where(partner >= 0, sizes + sizes[partner], 0)
                if sums.max() > chosen[-1]:
                    k = int(sums.argmax())
                    left[chosen.pop()] += 1
                    for size in (int(sizes[k]), int(sizes[partner[k]])):
                        chosen.append(size)
                        left[size] -= 1
        at = 0
        for size in chosen:
            piece = order[following[size]]
            following[size] += 1
            sequence[piece], offset[piece] = n, at
            at += size
        packed += len(chosen)
        n += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, with_ids: bool = False) -> DataFrame:
    """Pack whole documents into sequences of at most ``max_tokens`` tokens.

    Returns the rows of :func:`token_pieces` with ``sequence_id`` and ``offset``, the place
    in the sequence; sequences have no gaps. Only documents longer than a sequence are cut.

    Pieces are dealt at random to shards that are packed apart, each leaving at most a
    few sequences unfilled. Rows that repeat a doc_id are packed as often as they occur. An
    empty table gives no rows; other columns are not read.
    """
    pieces = token_pieces(docs, tokenizer_file, max_tokens, with_ids).checkpoint()
    shards = pieces.count() // SHARD_PIECES + 1

    def place(shard: pd.DataFrame) -> pd.DataFrame:
        # Copies of a row sort side by side and are alike, so a rerun gives the same rows.
        shard = shard.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = best_two_fit(shard["length"].to_numpy(), max_tokens)
        return shard.drop(columns="shard").assign(sequence_id=(shard["shard"].to_numpy() << 32) + sequence, offset=offset)

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("shard").applyInPandas(place, f"{schema}, sequence_id long, offset long")
