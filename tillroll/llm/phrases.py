"""Find phrases whose words occur together more often than apart.

Every word opens one window: itself and the words that follow it within its
piece of text, padded with nulls to the longest phrase. Only these longest
windows are counted. Spark's ``rollup`` then sums them over successively shorter
prefixes, which gives the count of every shorter phrase, of every word and of all
words, because each occurrence of a phrase is the beginning of exactly one window.

A phrase cannot occur more often than two or three neighbouring words in it. So a
window ends early where it would reach a word, pair or triple that occurs too
rarely. The rare ones are known from a first pass, whose result is a bit table of
fixed size: it may take a rare pair for a frequent one, which costs time, never
the other way round, and all reported counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import in_small_batches, mix, words
from tillroll.llm.storage import WorkTables
from tillroll.operators.appends import head_per_group

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_APART = _BREAK.copy()
_APART[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_RUN_BYTES = 1 << 21
_TABLE_BITS = 27


class _Run:
    """The words of a run of text, all pieces whole."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, seeds: np.ndarray):
        """``ends`` has the end of every text in ``data``, ``seeds`` a number for its language."""
        self.data = data
        offsets = np.concatenate([[0], ends])
        hashes, self.starts, self.ends, _ = words(data, offsets, _APART)
        self.owners = np.searchsorted(ends, self.starts, side="right")
        piece = np.cumsum(_BREAK[data])[self.starts] + self.owners
        self.hashes = mix(hashes + seeds[self.owners])
        self.joined = np.append(piece[1:] == piece[:-1], False)[:len(piece)]  # with the next word

    def sequences(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every length up to ``longest``: a key for that many words from each word on, and whether they are one piece."""
        keys, whole = self.hashes, np.ones(len(self.hashes), bool)
        yield keys, whole
        for k in range(1, longest):
            keys, whole = mix(keys * np.uint64(3) + np.roll(self.hashes, -k)), whole & np.roll(self.joined, 1 - k)
            yield keys, whole

    def texts(self, chosen: np.ndarray, there: np.ndarray) -> pa.Array:
        """The chosen words in lower case, null where they are not ``there``."""
        starts, sizes = self.starts[chosen], np.where(there, self.ends[chosen] - self.starts[chosen], 0)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)
        found = pa.LargeStringArray.from_buffers(len(chosen), pa.py_buffer(bounds), pa.py_buffer(_LOWER[self.data[places]]))
        return pa.compute.if_else(pa.array(there), found, None).cast(pa.string())


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Run, pa.Array]]:
    """Cut (lang, text) batches into runs of about ``_RUN_BYTES``; long texts are cut between two pieces."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= _RUN_BYTES:
            yield from _cut(held)
            held, size = [], 0
    if held:
        yield from _cut(held)


def _cut(batches: list[pa.RecordBatch]) -> Iterator[tuple[_Run, pa.Array]]:
    langs = pa.concat_arrays([batch.column(0) for batch in batches])
    texts = pa.concat_arrays([batch.column(1).cast(pa.large_string()) for batch in batches])
    names = langs.dictionary_encode()
    seeds = np.array([int.from_bytes(x.encode()[:8].ljust(8), "little") + len(x) for x in names.dictionary.to_pylist()], np.uint64)
    seeds = mix(seeds)[names.indices.to_numpy()] if len(langs) else seeds
    _, offsets, data = texts.buffers()
    if data is None:
        return
    ends = np.frombuffer(offsets, np.int64)[texts.offset:][1:len(texts) + 1]
    data, first = np.frombuffer(data, np.uint8)[:ends[-1]], 0
    while first < len(data):
        last = first + _RUN_BYTES
        while last < len(data) and not _BREAK[data[last - 1]] and ends[np.searchsorted(ends, last)] != last:
            step = data[last:last + 4096]
            stop = np.flatnonzero(_BREAK[step])
            last = min(last + (int(stop[0]) + 1 if len(stop) else len(step)), int(ends[np.searchsorted(ends, last)]))
        last = min(last, len(data))
        low, high = np.searchsorted(ends, first, side="right"), np.searchsorted(ends, last, side="left") + 1
        yield _Run(data[first:last], np.minimum(ends[low:high], last) - first, seeds[low:high]), langs.slice(low, high - low)
        first = last


def _frequent(documents: DataFrame, longest: int, least: int) -> np.ndarray:
    """A bit for every possible key of a word, pair or triple: whether one with that key may occur ``least`` times."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, _ in _runs(batches):
            keys, counts = np.unique(np.concatenate([x[whole] for x, whole in run.sequences(min(3, longest))]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    place = F.shiftrightunsigned("key", 64 - _TABLE_BITS) + 1
    often = documents.mapInArrow(task, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    parts = (often.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    table = np.zeros(1 << (_TABLE_BITS - 3), np.uint8)
    for part, bits in parts.toLocalIterator():  # at most 16 MB in all
        table[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _windows(documents: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, w1, w2, ..., n): how often each longest window occurs. A rare word has an empty one."""
    context = documents.sparkSession.sparkContext
    table = context.broadcast(_frequent(documents, longest, least))

    def often(keys: np.ndarray) -> np.ndarray:
        place = (keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        return (table.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, langs in _runs(batches):
            if not len(run.hashes):
                continue
            frequent = [whole & often(keys) for keys, whole in run.sequences(min(3, longest))]
            open_ = frequent[0]
            sizes, key = open_.astype(np.int64), np.where(open_, run.hashes, np.uint64(0))
            for k in range(1, longest):
                open_ = open_ & np.roll(frequent[min(k, 2)], min(0, 2 - k))
                sizes += open_
                key = np.where(open_, mix(key * np.uint64(7) + np.roll(run.hashes, -k)), key)
            languages = langs.dictionary_encode()
            key = mix(key + languages.indices.to_numpy().astype(np.uint64)[run.owners])
            _, chosen, counts = np.unique(key, return_index=True, return_counts=True)
            columns = [run.texts(np.minimum(chosen + k, len(key) - 1), sizes[chosen] > k) for k in range(longest)]
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(run.owners[chosen])), *columns, pa.array(counts)],
                                             ["lang", *_places(longest), "n"])

    return documents.mapInArrow(task, f"lang string, {', '.join(f'{w} string' for w in _places(longest))}, n long")


def _places(longest: int) -> list[str]:
    return [f"w{k}" for k in range(1, longest + 1)]


def phrase_counts(documents: DataFrame, lang_column: str = "lang", text_column: str = "text", longest: int = 4,
                  least: int = 30) -> DataFrame:
    """Count all phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Returns (lang, size, phrase, f); the row of size 0 has the number of all
    words of the language. See ``mine_phrases`` for what a word is.
    """
    documents = in_small_batches(documents).select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    places = _places(longest)
    summed = (_windows(documents, longest, least).rollup("lang", *places)
              .agg(F.sum("n").alias("f"), F.bit_count(F.grouping_id()).alias("left_out")))
    phrase = F.array_compact(F.array(*places))
    size = longest - F.col("left_out")
    return (summed.where((F.size(phrase) == size) & ((F.col("f") >= least) | (size == 0)))
            .select("lang", size.alias("size"), F.array_join(phrase, " ").alias("phrase"), "f"))


def mine_phrases(documents: DataFrame, lang_column: str = "lang", text_column: str = "text", longest: int = 4,
                 least: int = 30, covered_percent: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` closest phrases of 2 to ``longest`` words of every language.

    A-Z count as a-z. Texts are cut into pieces at line ends and at ``.,;:!?``,
    pieces into words at blanks and tabs. A phrase lies within a piece and occurs
    ``a`` >= ``least`` times, overlaps included. Cut in two anywhere, its parts
    occur ``l`` and ``r`` times; its score is the lowest floor(2,000,000 a / (l + r))
    of all cuts, the earliest one among equals. Phrases that mostly
    (``covered_percent``) occur inside one longer phrase are left out.

    Returns lang, ``rank`` from 1 (by score, then a, then phrase), phrase, a, l, r,
    n (all words of the language) and score. A null language is ``und``; null and
    empty texts have no words. Repeated rows count every time. Other columns are
    ignored. An empty table gives an empty result.
    """
    work = WorkTables(documents.sparkSession, "phrases")
    counts = work.store(phrase_counts(documents, lang_column, text_column, longest, least), "counts")
    found = counts.where("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))

    def part(first: str, size: str) -> str:
        return f"array_join(slice(words, {first}, {size}), ' ')"

    cuts = found.select("lang", "phrase", "a", "size", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr(part("1", "k")).alias("head"), F.expr(part("k + 1", "size - k")).alias("tail"))
    heads = counts.where("size > 0").select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = counts.where("size > 0").select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)").alias("score")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score, "k", "l", "r")).alias("cut")))

    inner = found.where("size > 2").select("lang", "a", "size", "words", F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.expr("sequence(1, size - length + 1)")).alias("first"))
    inner = (inner.select("lang", "a", F.expr(part("first", "length")).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    covered = F.expr(f"cast(longer as decimal(20,0)) * 100 >= cast(a as decimal(20,0)) * {int(covered_percent)}")
    kept = scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    first = head_per_group(kept, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], most, "rank")
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return first.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
