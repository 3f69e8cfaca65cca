"""Words as every corpus operator here counts them.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. ``bytes.split()`` without arguments separates at just
these six, and ``bytes.lower()`` lower-cases just A to Z, so texts are handled
as UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def split_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_bounds(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of each word in ``b" ".join(words)``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    return ends - lengths, ends
