"""Words of whole texts as arrays of 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z unless a caller asks for exact words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLANKS = b" \t\n\v\f\r"

_rng = np.random.default_rng(20)
_BLANK = np.isin(np.arange(256), np.frombuffer(BLANKS, np.uint8))
_LETTERS = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _LETTERS.copy()
_FOLDED[65:91] = _LETTERS[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes; a bijection."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(batch: pa.RecordBatch, column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``limit`` bytes of text each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def texts_as_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column on end, and where each text starts (one more at the end); null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or starts[-1] == starts[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def word_hashes(column: pa.Array, blank: np.ndarray = _BLANK, exact: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the number of the first word of each text (one more at the end).

    ``blank`` tells for each of the 256 bytes whether it parts words; ``exact`` keeps
    words apart that differ in case.
    """
    data, starts = texts_as_bytes(column)
    inside = ~blank[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = starts[:-1][starts[:-1] < starts[1:]]
    begins[firsts] = inside[firsts]
    at = np.flatnonzero(inside)
    first = np.flatnonzero(begins[at])
    if len(first) == 0:
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    lengths = np.diff(np.append(first, len(at)))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP))
    letters = _LETTERS if exact else _FOLDED
    hashes = np.add.reduceat(letters[data[at]] * powers[place], first)
    return mixed(hashes), np.searchsorted(at[first], starts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive words; of fewer words, one for the whole sequence."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = (out + words[k : len(words) - size + 1 + k]) * _STEP
    return mixed(out + np.uint64(size))


def map_texts(docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType | str, column: str = "text") -> DataFrame:
    """``work`` over all rows of ``docs``, a few megabytes of text at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield work(part)

    return docs.mapInArrow(run, schema)


def id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
