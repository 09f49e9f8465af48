"""Mine hard negatives: rows of another label that score just below a positive.

Anchors and rows meet in blocks, as products of two integer matrices. Each pair
of blocks passes on only the rows that can still be among the first of an
anchor, so what is shuffled does not hold all scores.

The survivors get the key (anchor, descending score, kind, id). They are dealt
out by anchor and sorted by key within each partition. One pass over the sorted
rows then suffices: a positive opens a window of lower scores, a negative is
given out for every window that it falls into, and a window closes when it is
full or the scores have passed it. No anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import in_small_batches
from tillroll.llm.storage import WorkTables
from tillroll.llm.vectors import matrices, vector_lists

_ANCHOR_BLOCK = 512
_ROW_BLOCK = 4096
_LARGEST = float(1 << 27)


def _whole_numbers(embeddings: DataFrame, scale: float) -> DataFrame:
    """(id, label, anchor, dimensions, vector) of the usable rows, components as whole numbers."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in matrices(batch.column(3)):
                found = np.clip(np.floor(found * scale), -_LARGEST, _LARGEST).astype(np.int64)
                columns = [batch.column(k).take(pa.array(rows)) for k in range(3)]
                sizes = pa.array(np.full(len(rows), found.shape[1], np.int32))
                yield pa.RecordBatch.from_arrays([*columns, sizes, vector_lists(found)], ["id", "label", "anchor", "dimensions", "vector"])

    return embeddings.where("label is not null and id is not null").mapInArrow(
        task, "id long, label string, anchor boolean, dimensions int, vector array<long>")


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Pack rows into blocks of about ``size`` rows with equal numbers of dimensions."""
    counts = rows.groupBy("dimensions").agg(F.ceil(F.count("*") / size).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")
    return (rows.join(F.broadcast(counts), "dimensions").groupBy("dimensions", part)
            .agg(F.collect_list(F.struct(*[c for c in rows.columns if c != "dimensions"])).alias(name)).drop("part"))


def _meet(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Every block of anchors with every block of rows: a stated set of queries against all rows."""
    return rows.join(anchors, "dimensions").select("anchors", "rows")


class _Block:
    def __init__(self, value: pa.Array):
        value = value.flatten()
        self.ids, self.labels = value.field("id").to_numpy(), value.field("label").to_numpy(zero_copy_only=False)
        vectors = value.field("vector")
        self.matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        self.value = value

    def scores(self, other: _Block) -> np.ndarray:
        """Exact integer inner products."""
        a, b = self.matrix, other.matrix
        if float(abs(a).max()) * float(abs(b).max()) * a.shape[1] < 1 << 53:  # doubles hold every sum exactly
            return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
        return a @ b.T


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """The places of the ``count`` highest scores, ties by smaller id."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        some = np.flatnonzero(scores >= least)
        return some[np.lexsort((ids[some], -scores[some]))[:count]]
    return np.arange(len(scores))


def _found(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    anchors = np.repeat([x for x, _, _ in parts], [len(x) for _, x, _ in parts]).astype(np.int64)
    ids, scores = (np.concatenate([np.empty(0, np.int64), *(x[k] for x in parts)]) for k in (1, 2))
    return pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(ids), pa.array(scores)], ["anchor_id", "id", "score"])


def _positives(blocks: DataFrame, count: int) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                anchors, rows = _Block(batch.column(0).slice(k, 1)), _Block(batch.column(1).slice(k, 1))
                parts = []
                for anchor, label, scores in zip(anchors.ids, anchors.labels, anchors.scores(rows)):
                    same = np.flatnonzero((rows.labels == label) & (rows.ids != anchor))
                    best = same[_first(scores[same], rows.ids[same], count)]
                    parts.append((anchor, rows.ids[best], scores[best]))
                yield _found(parts)

    return blocks.mapInArrow(task, "anchor_id long, id long, score long")


def _window(score: int, low: int, high: int) -> tuple[int, int]:
    """The least and largest whole score between ``low`` and ``high`` percent of a positive's score."""
    return -(-low * score // 100), high * score // 100


def _negatives(blocks: DataFrame, count: int, low: int, high: int) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                anchors, rows = _Block(batch.column(0).slice(k, 1)), _Block(batch.column(1).slice(k, 1))
                parts = []
                for anchor, label, positives, scores in zip(
                        anchors.ids, anchors.labels, anchors.value.field("positives").to_pylist(), anchors.scores(rows)):
                    bounds = [_window(score, low, high) for score in positives]
                    other = np.flatnonzero((rows.labels != label) & (scores >= min(x for x, _ in bounds)))
                    best = []
                    for least, most in bounds:
                        inside = other[(scores[other] >= least) & (scores[other] <= most)]
                        best.append(inside[_first(scores[inside], rows.ids[inside], count)])
                    chosen = np.unique(np.concatenate(best))
                    parts.append((anchor, rows.ids[chosen], scores[chosen]))
                yield _found(parts)

    return blocks.mapInArrow(task, "anchor_id long, id long, score long")


def _pass_windows(ordered: DataFrame, count: int, low: int, high: int) -> DataFrame:
    """Give out each positive's first ``count`` negatives from rows in the order of their keys."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for now, score, negative, key in zip(*(column.to_pylist() for column in batch.columns)):
                if now != anchor:
                    anchor, windows = now, []
                if not negative:
                    windows.append([*_window(score, low, high), 0, key, score])
                    continue
                for window in windows:
                    if window[0] <= score <= window[1] and window[2] < count:
                        window[2] += 1
                        out.append((anchor, window[3], window[2], key, window[4], score))
                windows = [x for x in windows if x[2] < count and x[0] <= score]
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names)

    return ordered.mapInArrow(task, "anchor_id long, positive_id long, rank int, negative_id long, "
                                    "positive_score long, negative_score long")


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, id_column: str = "vec_id", label_column: str = "label",
                        vector_column: str = "embedding", positives: int = 5, negatives: int = 10, low: int = 30,
                        high: int = 90, scale: float = 256.0) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives that score clearly lower.

    ``is_anchor`` is a condition on the table. A score is the inner product with
    the anchor, of components multiplied by ``scale`` and rounded down; higher
    scores come first, ties by smaller id. An anchor's positives are its first
    ``positives`` other rows of the same label. Each gets the first ``negatives``
    rows of other labels that score between ``low`` and ``high`` percent of it.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. A positive without such negatives has no row, so one with
    a score below 0 has none.

    Rows with a null id, label or vector or a null or non-finite component take
    no part; vectors of different lengths do not meet. Scaled components are cut
    to +-2^27, so that scores fit. Ids are whole numbers; repeated rows count
    every time, but none is its own positive. Other columns are ignored. An empty
    table gives an empty result.
    """
    work = WorkTables(embeddings.sparkSession, "hard-negatives")
    usable = in_small_batches(embeddings).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.col(vector_column).alias("vector"))
    usable = work.store(_whole_numbers(usable, scale), "rows")
    rows = work.store(_blocks(usable.drop("anchor"), _ROW_BLOCK, "rows"), "row-blocks")
    anchors = usable.where("anchor").drop("anchor").dropDuplicates(["id"])

    best = _positives(_meet(_blocks(anchors, _ANCHOR_BLOCK, "anchors"), rows), positives)
    first = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "id"))), 1, positives)
    best = work.store(best.groupBy("anchor_id").agg(first.alias("best")), "positives")
    judged = anchors.join(best.select(F.col("anchor_id").alias("id"), F.transform("best", lambda x: -x["down"]).alias("positives")), "id")
    lower = _negatives(_meet(_blocks(judged, _ANCHOR_BLOCK, "anchors"), rows), negatives, low, high)

    opened = best.select("anchor_id", F.explode("best").alias("b")).select(
        "anchor_id", F.col("b.id").alias("id"), (-F.col("b.down")).alias("score"), F.lit(False).alias("negative"))
    records = opened.unionByName(lower.withColumn("negative", F.lit(True)))
    ordered = records.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return _pass_windows(ordered.select("anchor_id", "score", "negative", "id"), negatives, low, high)
