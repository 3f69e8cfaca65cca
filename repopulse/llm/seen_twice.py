"""Which hashes occur more than once, told from two Bloom filters.

Each task fills one filter with the hashes it has seen and a second one with the
bits it has hit again. Filters of different tasks combine bit by bit: a bit is hit
twice if either task hit it twice or both hit it once. Membership in the second
filter never misses a repeated hash and sometimes suspects a single one, so callers
confirm suspects exactly.

The filters have a fixed size however large the corpus is. A corpus that fills them
makes more hashes suspects, which costs the callers shuffle volume, never results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

SLICES = 64
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _probes(hashes: np.ndarray, log_bits: int) -> tuple[np.ndarray, np.ndarray]:
    down = np.uint64(64 - log_bits)
    return hashes >> down, (hashes * _SPREAD) >> down


def _set(filter_: np.ndarray, bits: np.ndarray) -> None:
    """Set bits, all different, of a packed filter."""
    for k in range(8):
        filter_[(bits[(bits & np.uint64(7)) == k] >> np.uint64(3)).astype(np.int64)] |= np.uint8(1 << k)


def _has(filter_: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (filter_[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _merge(a: tuple[bytes, bytes], b: tuple[bytes, bytes]) -> tuple[bytes, bytes]:
    once_a, twice_a, once_b, twice_b = (np.frombuffer(zstandard.decompress(x), np.uint8) for x in (*a, *b))
    return zstandard.compress(once_a | once_b, 1), zstandard.compress(twice_a | twice_b | (once_a & once_b), 1)


class SeenTwice:
    """The second filter, sent to the executors once."""

    def __init__(self, hashed: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray], log_bits: int):
        """``hashes_of`` gives the unsigned 64-bit hashes of a batch of rows of ``hashed``."""

        def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            once, twice = np.zeros(2 ** (log_bits - 3), np.uint8), np.zeros(2 ** (log_bits - 3), np.uint8)
            for batch in batches:
                for probe in _probes(hashes_of(batch), log_bits):
                    bits, counts = np.unique(probe, return_counts=True)
                    _set(twice, bits[(counts > 1) | _has(once, bits)])
                    _set(once, bits)
            packed = [[zstandard.compress(part, 1) for part in x.reshape(SLICES, -1)] for x in (once, twice)]
            yield pa.record_batch([pa.array(range(SLICES), pa.int32()), *(pa.array(x, pa.binary()) for x in packed)], names=["slice", "once", "twice"])

        slices = hashed.mapInArrow(fill, "slice int, once binary, twice binary").rdd
        merged = slices.map(lambda r: (r[0], (bytes(r[1]), bytes(r[2])))).reduceByKey(_merge, SLICES)
        twice = dict(merged.mapValues(lambda x: x[1]).collect())
        empty = zstandard.compress(bytes(2 ** (log_bits - 3) // SLICES), 1)
        self._log_bits = log_bits
        self._filter = hashed.sparkSession.sparkContext.broadcast([twice.get(k, empty) for k in range(SLICES)])

    def opened(self) -> Callable[[np.ndarray], np.ndarray]:
        """For use inside a task: tells which of some hashes are suspected repeats."""
        filter_ = np.concatenate([np.frombuffer(zstandard.decompress(x), np.uint8) for x in self._filter.value])

        def suspected(hashes: np.ndarray) -> np.ndarray:
            first, second = _probes(hashes, self._log_bits)
            return _has(filter_, first) & _has(filter_, second)

        return suspected
