"""Pack tokenised documents into sequences of a fixed length by minimum bin slack.

Sequences are filled one after another, each as full as the remaining pieces
allow. The set of reachable sums is one large integer with a bit per sum, so
adding a piece is a shift and an "or". The search needs only how many pieces of
each length there are, at most one number per token of a sequence, and what it
returns is used as often as the pieces last. The driver therefore handles a
table of fixed size, while tokenising, numbering and placing the pieces run on
the executors.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import in_small_batches
from tillroll.llm.storage import WorkTables

# The vocabulary's split pattern and its special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, special_tokens=SPECIAL_TOKENS,
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_ids(ranks: bytes, text: str) -> np.ndarray:
    """The tokens of a text, even if it holds more white space in a row than the split pattern can match.

    Such a run is one piece, but for its last character, which goes with a word that follows.
    """
    try:
        return encoding(ranks).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        found, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(tuple(SPECIAL_TOKENS), end):
                end -= 1
            found.append(encoding(ranks).encode_to_numpy(text[at:run.start()], allowed_special="all"))
            found.append(encoding(ranks, r"(?s).+").encode_to_numpy(text[run.start():end]))
            at = end
        return np.concatenate([*found, encoding(ranks).encode_to_numpy(text[at:], allowed_special="all")])


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but perhaps the first."""
    first = length % size or min(length, size)
    return [(0, first), *((start, size) for start in range(first, length, size))]


def _pieces(documents: DataFrame, ranks: bytes, size: int, end_id: int, with_ids: bool) -> DataFrame:
    """Tokenise and cut every document; number the pieces of each length within their task."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        part, seen = TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in batches:
            for first in range(0, len(batch), 512):
                some = batch.slice(first, 512)
                rows, ids_of = [], []
                for k, text in enumerate(some.column(1).to_pylist()):
                    ids = np.append(token_ids(ranks, text or ""), end_id).astype("<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), size)):
                        own = ids[start:start + length]
                        rows.append((k, piece, start, length, zlib.crc32(own.tobytes()), part, seen[length]))
                        seen[length] += 1
                        if with_ids:
                            ids_of.append(own.astype(np.int32))
                table = np.array(rows, np.int64).reshape(-1, 7).T
                arrays = [some.column(0).take(pa.array(table[0])), *(pa.array(x) for x in table[1:])]
                names = ["id", "piece", "start", "length", "ids_crc32", "part", "nth"]
                if with_ids:
                    ends = np.cumsum([0, *map(len, ids_of)]).astype(np.int32)
                    arrays.append(pa.ListArray.from_arrays(ends, np.concatenate(ids_of) if ids_of else np.empty(0, np.int32)))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names)

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(task, f"id {kind}, piece long, start long, length long, ids_crc32 long, part long, "
                                      "nth long" + ", ids array<int>" * with_ids)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The available lengths, with repeats, whose sum comes closest to ``room`` from below.

    Longer pieces are tried first, so short ones stay for later gaps.
    """
    sums, full, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not sums >> room & 1:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= sums << length * take & full
            left -= take
            take *= 2
        if sums >> room & 1:
            break
    chosen: dict[int, int] = {}
    total = sums.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], size: int) -> np.ndarray:
    """Decide where the pieces of every length go.

    Starts each sequence with the longest piece left and adds the combination
    that leaves the least slack; the same filling is used again while pieces
    last. Returns rows (length, first number, pieces per sequence, first
    sequence, offset): pieces of a length, numbered from 0, fill consecutive
    sequences from there on.
    """
    counts = {length: n for length, n in counts.items() if n}
    used: dict[int, int] = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest({k: n for k, n in counts.items() if n}, size - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], n, sequence, offset))
            offset += length * n
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _placed(pieces: DataFrame, plan: np.ndarray) -> DataFrame:
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    def task(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        plan = shared.value
        for lengths, numbers in columns:
            lengths, numbers = lengths.to_numpy(), numbers.to_numpy()
            at = np.empty(len(lengths), np.int64)
            for length in np.unique(lengths).tolist():
                a, b = np.searchsorted(plan[:, 0], [length, length + 1])
                here = lengths == length
                at[here] = a + np.searchsorted(plan[a:b, 1], numbers[here], side="right") - 1
            _, first, each, sequence, offset = plan[at].T if len(at) else np.empty((5, 0), np.int64)
            turn, place = np.divmod(numbers - first, np.maximum(each, 1))
            yield pa.StructArray.from_arrays(
                [pa.array(sequence + turn), pa.array(offset + place * lengths)], ["sequence_id", "offset"])

    found = F.arrow_udf(task, "sequence_id long, offset long")
    return pieces.withColumn("place", found("length", "number"))


def pack_documents(documents: DataFrame, ranks_file: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text", size: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Place every document in as few sequences of ``size`` tokens as the search finds.

    A document's tokens are followed by ``end_id``. Documents of more than
    ``size`` tokens are cut into pieces, of which only the first may be shorter.
    Returns one row per piece: the id, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset``
    and, if asked for, the token ``ids``.

    ``ranks_file`` is a byte-level BPE rank file that the driver can read, by
    default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``. Null and
    empty texts hold only the end token. Repeated rows and null ids are packed
    like any others; other columns are ignored.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    work = WorkTables(documents.sparkSession, "packing")
    documents = in_small_batches(documents).select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    pieces = work.store(_pieces(documents, ranks, size, end_id, with_ids), "pieces")
    parts = work.store(pieces.groupBy("length", "part").count(), "parts")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    counts = {row["length"]: row["n"] for row in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    numbered = pieces.join(offsets, ["length", "part"]).withColumn("number", F.col("before") + F.col("nth"))
    return _placed(numbered, plan_sequences(counts, size)).select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32",
        F.col("place.sequence_id").alias("sequence_id"), F.col("place.offset").alias("offset"),
        *["ids"] * with_ids)
