"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

One random permutation scatters a document's shingles over a ring, a second
one, read at every shingle's place and the places right after it, gives all
signature coordinates: coordinate k is the smallest value found k steps on.
Documents that agree on all coordinates of a band become candidates, and only
full shingle sets decide whether two documents are linked.

Work stays in proportion to the input when groups are very large:

* Documents with equal shingle sets count as one node.
* In every bucket the nodes are compared with one centre, the node with the
  fewest shingles of its own. That settles nearly all of them.
* Two nodes of one bucket that are still in different components are compared
  too, unless a bound shows that they cannot be similar enough: shingles found
  in no other candidate can never be shared. So no link between candidates is
  lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import chunks, in_small_batches, mix, shingle_sets, words
from tillroll.llm.components import components
from tillroll.llm.storage import WorkTables

_RING_BITS = 20


@lru_cache(maxsize=2)
def _ring(coordinates: int) -> np.ndarray:
    """Row p holds the values of the second permutation at places p, p+1, ..."""
    values = np.random.RandomState(11).permutation(1 << _RING_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[:coordinates - 1]]), coordinates)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The circulant MinHash signature of a non-empty array of 64-bit shingles."""
    ring = _ring(coordinates)
    places = (mix(shingles + np.uint64(1)) >> np.uint64(64 - _RING_BITS)).astype(np.int64)
    low = ring[places[:1024]].min(axis=0)
    for k in range(1024, len(places), 1024):
        np.minimum(low, ring[places[k:k + 1024]].min(axis=0), out=low)
    return low


def band_keys(low: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band, different for equal values in different bands."""
    rows = low.reshape(bands, -1).astype(np.uint64)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in rows.T:
        keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + column)
    return keys.view(np.int64)


def _set_id(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a set."""
    return (mix(shingles).sum(dtype=np.uint64).tobytes()
            + mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).tobytes())


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for _, data, offsets in chunks(batch.column(1)):
        hashes, _, _, bounds = words(data, offsets)
        yield from shingle_sets(hashes, bounds, size)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate(arrays).view(np.int64) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(ends, values)


def _sign(documents: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.int64)
        for batch in batches:
            counts, ids, keys = [], [], []
            for found in _sets(batch, size):
                counts.append(len(found))
                ids.append(_set_id(found))
                keys.append(band_keys(signature(found, bands * rows), bands) if len(found) else nothing)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), _lists(keys)],
                ["id", "n", "set_id", "bands"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(task, f"id {kind}, n long, set_id binary, bands array<long>")


def _shingles(documents: DataFrame, size: int) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for _, data, offsets in chunks(batch.column(1)):
                hashes, _, _, bounds = words(data, offsets)
                found = shingle_sets(hashes, bounds, size)
                row += len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(x) for x in found], pa.binary()), _lists(found)], ["set_id", "shingles"])

    return documents.mapInArrow(task, "set_id binary, shingles array<long>")


def _similar(shared: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return shared * 100 >= (n_a + n_b - shared) * percent


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two nodes could be similar enough, by their sizes and their own shingles."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    return _similar(F.least(n_a - F.col(f"{a}.own"), n_b - F.col(f"{b}.own")), n_a, n_b, percent)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(_similar(shared, F.size("set_a"), F.size("set_b"), percent)).select("a", "b"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 85, bands: int = 20, rows: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to) and ``kept`` (whether that is its own id).
    With 20 bands of 5 rows, two documents at 85 % miss each other once in
    100,000 times.

    A null or wordless text has no shingles and links with nothing; fewer than
    ``shingle_words`` words count as one shingle. Rows that repeat an id and
    text get equal results. Null ids are passed over when a component is named;
    a component without any id has a null one and its rows are kept. Other
    columns are ignored.
    """
    work = WorkTables(documents.sparkSession, "near-duplicates")
    documents = in_small_batches(documents).select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = work.store(_sign(documents, shingle_words, bands, rows), "signed")
    nodes = (signed.where("n > 0").groupBy("set_id")
             .agg(F.min("id").alias("first_id"), F.max("n").alias("n"), F.first("bands").alias("bands"))
             .withColumn("node", F.monotonically_increasing_id()))
    nodes = work.store(nodes, "nodes")

    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").count().where("count > 1")
    members = work.store(members.join(shared, "bucket", "left_semi"), "members")
    chosen = work.store(nodes.join(members.select("node").distinct(), "node", "left_semi"), "chosen")

    wanted = work.store_side(chosen.select(F.col("first_id").alias("wanted")).distinct(), "wanted")
    sets = _shingles(documents.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi"), shingle_words)
    sets = sets.join(chosen.select("set_id", "node"), "set_id").dropDuplicates(["node"]).select("node", "shingles")
    sets = work.store(sets, "sets")
    own = (sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.count("*").alias("holders"), F.min("node").alias("node")).where("holders = 1")
           .groupBy("node").agg(F.count("*").alias("own")))
    facts = chosen.join(own, "node", "left").select("node", "n", "bands", F.coalesce("own", F.lit(0)).alias("own"))
    facts = work.store(facts, "facts")

    placed = members.join(facts.drop("bands"), "node")
    centres = placed.groupBy("bucket").agg(F.min(F.struct("own", "node", "n")).alias("c")).select("bucket", "c.*")
    pairs = (placed.alias("x").join(centres.alias("y"), "bucket")
             .where((F.col("x.node") != F.col("y.node")) & _possible("x", "y", percent))
             .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct())
    links = work.store(_confirmed(pairs, sets, percent), "confirmed")
    roots = components(links, work)

    open_members = _open_members(members, facts, roots, work)
    more = work.store(_confirmed(_remaining_pairs(open_members, percent), sets, percent), "confirmed")
    if not more.isEmpty():
        roots = components(links.union(more), work)

    named = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = work.store(named.join(names, "root").select("set_id", "component_id"), "named")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (signed.join(named, "set_id", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))


def _open_members(members: DataFrame, facts: DataFrame, roots: DataFrame, work: WorkTables) -> DataFrame:
    """Members of the buckets that hold more than one component."""
    marked = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = marked.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return work.store(marked.join(mixed, "bucket", "left_semi").join(facts, "node"), "open")


def _remaining_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket from different components that could be similar enough.

    A pair that shares several buckets comes from the first of them only.
    """
    members = members.where((F.col("n") - F.col("own")) * 100 >= F.col("n") * percent)
    members = members.withColumn("before", F.slice(
        "bands", F.lit(1), F.greatest(F.array_position("bands", F.col("bucket")).cast("int") - 1, F.lit(0))))
    x, y = members.alias("x"), members.alias("y")
    return (x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.node") > F.col("y.node"))
                   & (F.col("x.root") != F.col("y.root")) & _possible("x", "y", percent)
                   & ~F.arrays_overlap("x.before", "y.before"))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))


def keep_one_per_group(documents: DataFrame, groups: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """The documents that ``near_duplicates`` keeps, with all their columns.

    Rows that repeat both id and text count once. Texts without words all stay.
    Ids must tell different texts apart; where they may not, a struct of the id
    and a hash of the text can be the id column here and there.
    """
    work = WorkTables(documents.sparkSession, "one-per-group")
    groups = work.store(groups, "groups")

    def holding(found: DataFrame, how: str, ids: DataFrame) -> DataFrame:
        return found.join(ids, F.col(id_column).eqNullSafe(F.col("_id")), how)

    own_id = F.col(id_column).alias("_id")
    rest = holding(documents, "left_anti", work.store_side(groups.where("not kept").select(own_id).distinct(), "gone"))
    repeated = work.store_side(groups.where("kept and n_shingles > 0").groupBy(own_id).count().where("count > 1")
                               .select("_id"), "repeated")
    once = holding(rest, "left_semi", repeated).dropDuplicates([id_column, text_column])
    return holding(rest, "left_anti", repeated).unionByName(once)
