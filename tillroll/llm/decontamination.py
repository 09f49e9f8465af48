"""Find training passages that hold items of a test set.

The items form an inverted index whose terms are pairs of neighbouring words.
Every posting has its BM25 impact divided by the score that the item gets for
its own text, so a passage scores between 0 and 1: how much of the item it
covers, rare pairs counting most. Postings are
cut into blocks that know their largest impact. A passage is a query: block-max
WAND walks its terms' postings in item order and skips items and whole blocks
that cannot reach the threshold, and returns every item that does.

A high score only says that most pairs are there. An item counts as found if its
question and its answer both overlap with the passage in runs of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import chunks, in_small_batches, mix, shingle_sets, words

_K1, _B = 1.2, 0.75
_BLOCK = 32
_RUN = 3


@dataclass(frozen=True)
class TestIndex:
    """Postings of term t are ``items[first[t]:first[t + 1]]``, in item order."""

    ids: list
    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    block_ends: list[list[int]]
    block_tops: list[list[float]]
    tops: np.ndarray
    questions: list[tuple[int, np.ndarray]]
    answers: list[tuple[int, np.ndarray]]
    longest: int


def _answer_start(text: str) -> int:
    """Where the last sentence starts, or the last third of the words if there is only one sentence."""
    body = text.rstrip()
    cuts = [body.rfind(mark, 0, len(body) - 1) for mark in (". ", "? ", "! ", "\n")]
    if max(cuts) > 0:
        return max(cuts) + 1
    parts = body.split(" ")
    return len(" ".join(parts[:len(parts) - max(1, len(parts) // 3)]))


def pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash for each word with the word after it."""
    return mix(hashes[:-1] * np.uint64(0xD6E8FEB86659FD93) + hashes[1:])


def build_index(rows: list[tuple[object, str]]) -> TestIndex:
    """Index (id, text) rows; a text of fewer than two words is left out."""
    rows = [(key, text) for key, text in rows if text and len(text.split()) > 1]

    def hashed(texts: list[str]) -> list[np.ndarray]:
        found = []
        for _, data, offsets in chunks(pa.array(texts, pa.string())):
            hashes, _, _, bounds = words(data, offsets)
            found += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        return found

    texts = [text for _, text in rows]
    cuts = [_answer_start(text) for text in texts]
    found = hashed(texts)
    questions = [_runs(x) for x in hashed([text[:cut] for text, cut in zip(texts, cuts)])]
    answers = [_runs(x) for x in hashed([text[cut:] for text, cut in zip(texts, cuts)])]
    lengths = np.array([len(x) for x in found], float)
    counted = [np.unique(pairs(x), return_counts=True) for x in found]
    items = np.repeat(np.arange(len(rows)), [len(x) for x, _ in counted])
    hashes = np.concatenate([x for x, _ in counted]) if rows else np.empty(0, np.uint64)
    times = np.concatenate([n for _, n in counted]).astype(float) if rows else np.empty(0)
    terms, term_of, holders = np.unique(hashes, return_inverse=True, return_counts=True)
    rarity = np.log1p((len(rows) - holders + 0.5) / (holders + 0.5))
    relative = lengths[items] / max(lengths.mean(), 1) if rows else times
    impacts = rarity[term_of] * times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * relative))
    impacts /= np.bincount(items, impacts, minlength=len(rows))[items]
    order = np.lexsort((items, term_of))
    items, impacts = items[order], impacts[order]
    first = np.concatenate([[0], np.cumsum(holders)]).astype(np.int64)
    blocks = [range(a, b, _BLOCK) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    return TestIndex(
        [key for key, _ in rows], terms, first, items, impacts,
        [[int(items[min(k + _BLOCK, b.stop) - 1]) for k in b] for b in blocks],
        [[float(impacts[k:min(k + _BLOCK, b.stop)].max()) for k in b] for b in blocks],
        np.maximum.reduceat(impacts, first[:-1]) if len(terms) else np.empty(0),
        questions, answers, int(lengths.max()) if rows else 0)


def search(index: TestIndex, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
    """All items whose score for a set of term numbers is at least ``threshold``, by block-max WAND."""
    found = []
    # A cursor: [current item, position, end, term, largest impact]
    cursors = [[int(index.items[index.first[t]]), int(index.first[t]), int(index.first[t + 1]), t, float(index.tops[t])]
               for t in terms.tolist()]
    slack = threshold - 1e-9
    while cursors:
        cursors.sort()
        reach, pivot = 0.0, -1
        for k, cursor in enumerate(cursors):
            reach += cursor[4]
            if reach >= slack:
                pivot = k
                break
        if pivot < 0:
            break
        item = cursors[pivot][0]
        while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
            pivot += 1
        reach, until = 0.0, len(index.ids)
        for _, _, _, term, _ in cursors[:pivot + 1]:
            ends = index.block_ends[term]
            block = int(np.searchsorted(ends, item)) if len(ends) > 1 else int(ends[0] < item)
            if block < len(ends):
                reach += index.block_tops[term][block]
                until = min(until, ends[block] + 1)
        target = item
        if reach < slack:  # none of these blocks can lift an item before their nearest end
            target = max(item + 1, min([until, *(c[0] for c in cursors[pivot + 1:pivot + 2])]))
        elif cursors[0][0] == item:
            score = sum(float(index.impacts[c[1]]) for c in cursors[:pivot + 1])
            if score >= slack:
                found.append((item, score))
            target = item + 1
        for cursor in cursors[:pivot + 1]:
            if cursor[0] < target:
                cursor[1] += int(np.searchsorted(index.items[cursor[1]:cursor[2]], target))
                cursor[0] = int(index.items[cursor[1]]) if cursor[1] < cursor[2] else -1
        cursors = [c for c in cursors if c[0] >= 0]
    return found


def _runs(hashes: np.ndarray, size: int = _RUN) -> tuple[int, np.ndarray]:
    """The distinct runs of ``size`` words, or of all words if there are fewer, and their size."""
    size = min(size, len(hashes))
    return size, shingle_sets(hashes, np.array([0, len(hashes)]), size)[0] if size else hashes


def _overlap(wanted: tuple[int, np.ndarray], passage: np.ndarray) -> float:
    """The share of a text's runs that a passage has too; 1 for a text without words."""
    size, runs = wanted
    return float(np.isin(runs, _runs(passage, size)[1]).mean()) if size else 1.0


def passages(index: TestIndex, hashes: np.ndarray, bounds: np.ndarray,
             threshold: float) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Passages that might reach the threshold: (text, first word, last word + 1, distinct terms).

    Passages are twice as long as the longest item and start one such length
    apart, so each place where an item could stand lies within one of them.
    """
    if not len(index.terms):
        return
    found = np.append(pairs(hashes), np.zeros(min(1, len(hashes)), np.uint64))
    at = np.minimum(np.searchsorted(index.terms, found), len(index.terms) - 1)
    known = index.terms[at] == found
    known[bounds[1:][np.diff(bounds) > 0] - 1] = False  # the last word of a text has no next one
    sums = np.concatenate([[0.0], np.cumsum(np.where(known, index.tops[at], 0.0))])
    step = index.longest
    counts = np.maximum(1, -(-(np.diff(bounds) - step) // step))
    owner = np.repeat(np.arange(len(counts)), counts)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = bounds[:-1][owner] + turn * step
    ends = np.minimum(starts + 2 * step, bounds[1:][owner])
    for k in np.flatnonzero(sums[ends] - sums[starts] >= threshold).tolist():
        a, b = int(starts[k]), int(ends[k])
        terms = np.unique(at[a:b][known[a:b]])
        if index.tops[terms].sum() >= threshold:
            yield int(owner[k]), a, b, terms


def find_leaks(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_id_column: str = "item_id", item_text_column: str = "text", threshold: float = 0.5,
               overlap: float = 0.5, items_per_index: int = 50_000) -> DataFrame:
    """Return every test item that a document holds.

    One row per document and item: both ids, ``first_word`` and ``words`` (the
    best passage), ``score``, ``question_overlap`` and ``answer_overlap``. An
    item's answer is its last sentence, or the last third of a single sentence.

    Only indexes of about ``items_per_index`` items are sent to the executors;
    a larger test set is searched in several passes over the documents. Null,
    empty and one-word texts on either side match nothing. Repeated rows give
    repeated results, null ids are passed on, other columns are ignored.
    """
    spark = documents.sparkSession
    items = items.select(F.col(item_id_column).alias("item_id"), F.col(item_text_column).cast("string").alias("text"))
    documents = in_small_batches(documents).select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    parts = max(1, -(-items.count() // items_per_index))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    kinds = documents.schema["id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = (f"id {kinds[0]}, item int, first_word long, words long, score double, "
              "question_overlap double, answer_overlap double")
    found = []
    for k in range(parts):
        some = items.where(part == k).toArrow()
        index = build_index(list(enumerate(some["text"].to_pylist())))
        shared = spark.sparkContext.broadcast(index)
        # An Arrow table reaches Spark without Python workers, which would stay in memory beside those of the search.
        ids = spark.createDataFrame(pa.table({
            "item": pa.array(range(len(index.ids)), pa.int32()),
            "item_id": some["item_id"].take(pa.array(index.ids, pa.int64()))}), f"item int, item_id {kinds[1]}")
        leaks = documents.mapInArrow(_search_task(shared, threshold, overlap), schema)
        found.append(leaks.join(ids, "item").select(
            F.col("id").alias(id_column), F.col("item_id").alias(item_id_column), "first_word", "words", "score",
            "question_overlap", "answer_overlap"))
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.union(more)
    return leaks


def _search_task(shared, threshold: float, overlap: float):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            best: dict[tuple[int, int], tuple] = {}
            for first, data, offsets in chunks(batch.column(1)):
                hashes, _, _, bounds = words(data, offsets)
                for text, a, b, terms in passages(index, hashes, bounds, threshold):
                    for item, score in search(index, terms, threshold):
                        question = _overlap(index.questions[item], hashes[a:b])
                        answer = _overlap(index.answers[item], hashes[a:b])
                        if question >= overlap and answer >= overlap:
                            row = (score, question, answer, -(a - int(bounds[text])), b - a)
                            best[first + text, item] = max(row, best.get((first + text, item), row))
            keys = np.array(list(best), np.int64).reshape(-1, 2)
            score, question, answer, start, count = zip(*best.values()) if best else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keys[:, 0])), pa.array(keys[:, 1].astype(np.int32)),
                 pa.array([-x for x in start], pa.int64()), pa.array(count, pa.int64()),
                 pa.array(score, pa.float64()), pa.array(question, pa.float64()), pa.array(answer, pa.float64())],
                ["id", "item", "first_word", "words", "score", "question_overlap", "answer_overlap"])

    return task
