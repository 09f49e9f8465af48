"""Whole-batch text work in NumPy, for use inside ``mapInArrow`` tasks.

A column of texts arrives as one UTF-8 buffer with offsets. The functions here
find words and lines in that buffer and hash them without a Python loop over
characters. Words are maximal runs of bytes other than space and ``\\t``-``\\r``;
hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_CHUNK_BYTES = 1 << 17
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.RandomState(20240601)
_CODE = _random.randint(1, 2**63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.randint(1, 2**63, 4096, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_BLOCK = _random.randint(1, 2**63, 4096, dtype=np.int64).astype(np.uint64) | np.uint64(1)
_BLOCK[0] = 1  # so that a short word has the same hash in a short and in a long run of texts
_FOLDED = np.arange(256)
_FOLDED[ord("A"):ord("Z") + 1] += 32


def in_small_batches(documents: DataFrame, rows: int = 500) -> DataFrame:
    """Let Spark hand documents to Python at most ``rows`` or about 8 MB at a time, as some are very long.

    This sets the session's ``spark.sql.execution.arrow.maxRecordsPerBatch``,
    unless it is lower already, and ``maxBytesPerBatch``. Returns the documents
    unchanged.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(documents.sparkSession.conf.get(key))
    if now <= 0 or now > rows:
        documents.sparkSession.conf.set(key, rows)
    return documents


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every output bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(32))) * _SPREAD
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def chunks(texts: pa.Array, max_bytes: int = _CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``max_bytes``.

    Yields (index of the first text, bytes, offsets into the bytes). A null is
    an empty text. A text longer than ``max_bytes`` makes a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _hash_spans(data: np.ndarray, starts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Hash the bytes from each start up to the next one; bytes of code 0 count for nothing."""
    if not len(starts):
        return np.empty(0, np.uint64)
    data = data[starts[0]:]
    at = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(at, np.diff(at, append=len(data)))
    values = code[data] * _PLACE[place & 4095]
    if len(data) > 4096:
        values *= _BLOCK[(place >> 12) & 4095]
    return mix(np.add.reduceat(values, at))


def words(data: np.ndarray, offsets: np.ndarray,
          space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the words of every text: (hashes with A-Z folded, starts, ends, first word of each text and the total).

    ``space`` marks the bytes that part words.
    """
    inside = ~space[data]
    before, after = np.empty_like(inside), np.empty_like(inside)
    if len(data):
        before[0], after[-1] = False, False
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        before[edges], after[edges - 1] = False, False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return _hash_spans(data, starts, np.where(space, np.uint64(0), _CODE[_FOLDED])), starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``size`` words of every text.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        total += hashes[k:k + len(total)] * _PLACE[k]
    total = mix(total)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(total[a:b - size + 1]))
        elif b > a:
            whole = (hashes[a:b] * _PLACE[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([whole], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
