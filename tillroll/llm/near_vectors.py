"""Near-duplicate embeddings by a pivot-permutation index and exact cosines.

A vector is described by the first of all reference points in the order of their
distance from it. Vectors at a small angle have the same ones. Two vectors become candidates if they share
enough of their first reference points; the inverted lists are kept per
combination of that many points, so that being on one list together means having
that shared count, and no list holds all vectors near one popular point.

Work stays in proportion to the input when groups are very large. Equal vectors
count as one node. Nodes within half the allowed angle of a centre form a ball:
all of them are linked with each other, so their links are counted, not listed.
A vector is then compared with the centres of other balls that share a list with
its own. The ball's radius settles most cases for all its members at once; the
rest is compared in blocks, as products of two matrices.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import in_small_batches, mix
from tillroll.llm.components import components
from tillroll.llm.storage import WorkTables
from tillroll.llm.vectors import inner_product, matrices, vector_lists

_BLOCK_ROWS = 256


def _directions(count: int, dimensions: int, seed: int) -> np.ndarray:
    found = np.random.RandomState(seed).standard_normal((count, dimensions))
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _nearest(vectors: np.ndarray, references: np.ndarray, first: int) -> np.ndarray:
    """The numbers of the ``first`` nearest reference points of every vector, sorted."""
    return np.sort(np.argpartition(-(vectors @ references.T), first - 1, axis=1)[:, :first], axis=1)


@lru_cache(maxsize=8)
def reference_points(dimensions: int, cosine: float, first: int, shared: int) -> np.ndarray:
    """As many random directions as the index can have and still find 95 % of the pairs right at ``cosine``.

    More points make shorter lists, but then close vectors share fewer of them,
    above all in few dimensions. Tried out on 500 made-up pairs.
    """
    ones = _directions(500, dimensions, 5)
    aside = _directions(500, dimensions, 6)
    aside -= (aside * ones).sum(axis=1, keepdims=True) * ones
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    others = cosine * ones + math.sqrt(max(0.0, 1 - cosine * cosine)) * aside
    count = 2048
    while count > first:
        points = _directions(count, dimensions, 7)
        a, b = _nearest(ones, points, first), _nearest(others, points, first)
        if ((a[:, :, None] == b[:, None, :]).any(axis=2).sum(axis=1) >= shared).mean() >= 0.95:
            return points
        count //= 2
    return _directions(first, dimensions, 7)


def _describe(embeddings: DataFrame, cosine: float, first: int, shared: int) -> DataFrame:
    """(id, digest, vector, lists): digest, unit vector and lists are null for a vector that cannot be compared."""
    chosen = np.array(list(combinations(range(first), shared)))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "digest", "vector", "lists"]
        for batch in batches:
            rest = np.ones(len(batch), bool)
            for rows, found in matrices(batch.column(1)):
                found = found / np.maximum(abs(found).max(axis=1, keepdims=True), 1e-300)
                length = np.linalg.norm(found, axis=1)
                rows, found = rows[length > 0], found[length > 0] / length[length > 0, None] + 0.0
                rest[rows] = False
                points = reference_points(found.shape[1], cosine, first, shared)
                near = _nearest(found, points, first).astype(np.uint64)
                keys = np.full((len(rows), len(chosen)), found.shape[1], np.uint64)
                for place in chosen.T:
                    keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + near[:, place])
                bits = found.view(np.uint64)
                places = mix(np.arange(1, found.shape[1] + 1, dtype=np.uint64))
                digests = np.stack([mix(bits ^ places).sum(axis=1), mix(bits + places).sum(axis=1)], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array([x.tobytes() for x in digests], pa.binary()),
                     vector_lists(found), vector_lists(keys.view(np.int64))], names)
            ids = batch.column(0).filter(pa.array(rest))
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.nulls(len(ids), kind) for kind in (pa.binary(), pa.list_(pa.float64()), pa.list_(pa.int64())))], names)

    kind = embeddings.schema["id"].dataType.simpleString()
    return embeddings.mapInArrow(task, f"id {kind}, digest binary, vector array<double>, lists array<long>")


def _balls(nodes: DataFrame, least: float, work: WorkTables) -> DataFrame:
    """Put nodes into balls: (node, ball, near), where near is the cosine to the ball's centre.

    The first node of each list is a centre for the others on it. Nodes that no
    centre is near to have a ball of their own.
    """
    vectors = nodes.select("node", "vector")
    listed = nodes.select("node", F.explode("lists").alias("list"))
    centres = listed.groupBy("list").agg(F.min("node").alias("ball"), F.max("node").alias("last")).where("ball < last")
    pairs = listed.join(centres, "list").where("node > ball").select("node", "ball").distinct()
    near = (pairs.join(vectors, "node")
            .join(vectors.select(F.col("node").alias("ball"), F.col("vector").alias("centre")), "ball")
            .select("node", "ball", inner_product("vector", "centre").alias("near")).where(F.col("near") >= least))
    inside = work.store(near.groupBy("node").agg(F.min(F.struct("ball", "near")).alias("b")).select("node", "b.*"), "inside")
    alone = nodes.select("node").join(inside, "node", "left_anti")
    return inside.union(alone.select("node", F.col("node").alias("ball"), F.lit(1.0).alias("near")))


def _in_blocks(vectors: DataFrame, name: str) -> DataFrame:
    """Pack (other, node, n, vector) into blocks of about ``_BLOCK_ROWS`` rows of the same ``other``."""
    parts = vectors.groupBy("other").agg(F.ceil(F.count("*") / _BLOCK_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")
    return (vectors.join(parts, "other").groupBy("other", part)
            .agg(F.collect_list(F.struct("node", "n", "vector")).alias(name)).drop("part"))


def _compare_blocks(pairs: DataFrame, cosine: float) -> DataFrame:
    """(node, other, links) for every node on the left: how many vectors of the right block are close."""
    def unpack(value: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = value.field("vector")
        return (value.field("node").to_numpy(), value.field("n").to_numpy(),
                vectors.flatten().to_numpy().reshape(len(vectors), -1))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                nodes, _, left = unpack(batch.column(1).slice(row, 1).flatten())
                _, weights, right = unpack(batch.column(2).slice(row, 1).flatten())
                links = (left @ right.T >= cosine) @ weights
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes), pa.repeat(batch.column(0)[row], len(nodes)), pa.array(links)], ["node", "other", "links"])

    return pairs.select("other", "open", "members").mapInArrow(task, "node long, other long, links long")


def near_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 cosine: float = 0.95, first: int = 8, shared: int = 4) -> DataFrame:
    """Group vectors whose cosine is ``cosine`` or more, directly or through others.

    Returns one row per input row: the id, ``n_links`` (other rows that close),
    ``component_id`` (the smallest id that links lead to) and ``kept`` (whether
    that is its own id). Two vectors are compared if they share ``shared`` of the
    ``first`` reference points nearest to them; of pairs right at ``cosine`` that
    finds 95 %, of closer ones more.

    Vectors that are null, empty or zero or hold null or non-finite components
    link with nothing, and neither do vectors of different lengths. Repeated rows
    link with each other. Null ids are passed over when a component is named; a
    component without any id has a null one and its rows are kept. Other columns
    are ignored. An empty table gives an empty result.
    """
    work = WorkTables(embeddings.sparkSession, "near-vectors")
    embeddings = in_small_batches(embeddings).select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    described = work.store(_describe(embeddings, cosine, first, shared), "described")
    nodes = (described.where("digest is not null").groupBy("digest")
             .agg(F.min("id").alias("first_id"), F.count("*").alias("n"), F.first("vector").alias("vector"),
                  F.first("lists").alias("lists"))
             .withColumn("node", F.monotonically_increasing_id()))
    nodes = work.store(nodes, "nodes")
    half = math.sqrt((1 + cosine) / 2)
    members = nodes.join(_balls(nodes, half + 1e-12, work), "node")
    members = work.store(members.select("node", "ball", "near", "n", "first_id", "vector", "lists"), "members")
    balls = members.groupBy("ball").agg(F.sum("n").alias("size"), F.min("near").alias("near"), F.min("first_id").alias("first_id"))
    balls = work.store(balls.join(nodes.select(F.col("node").alias("ball"), F.col("vector").alias("centre")), "ball"), "balls")

    listed = members.select("ball", F.explode("lists").alias("list")).distinct()
    shown = listed.groupBy("list").agg(F.min("ball").alias("low"), F.max("ball").alias("high")).where("low < high")
    listed = work.store(listed.join(shown.select("list"), "list", "left_semi"), "listed")
    pairs = listed.join(listed.select("list", F.col("ball").alias("other")), "list").where("ball < other").select("ball", "other").distinct()
    pairs = pairs.select(F.explode(F.array(F.struct("ball", "other"), F.struct(F.col("other").alias("ball"), F.col("ball").alias("other")))).alias("p")).select("p.*")
    other = balls.select(F.col("ball").alias("other"), "size", F.col("near").alias("reach"), "centre")
    met = pairs.join(members.select("ball", "node", "n", "vector"), "ball").join(other, "other")
    angle, radius, limit = F.acos(F.least("cos", F.lit(1.0))), F.acos(F.least("reach", F.lit(1.0))), math.acos(cosine)
    verdict = (F.when(F.col("reach") >= 1, F.col("cos") >= cosine)  # the centre is all there is
               .when(angle + radius < limit - 1e-7, True).when(angle - radius > limit + 1e-7, False))
    met = met.withColumn("cos", inner_product("vector", "centre")).withColumn("close", verdict)
    met = work.store(met.where("close is null or close").select(
        "ball", "other", "node", "n", "size", "close", F.when(F.col("close").isNull(), F.col("vector")).alias("vector")), "met")

    unsure = _in_blocks(met.where("close is null").select("other", "node", "n", "vector"), "open")
    wanted = members.join(met.where("close is null").select(F.col("other").alias("ball")).distinct(), "ball", "left_semi")
    against = _in_blocks(wanted.select(F.col("ball").alias("other"), "node", "n", "vector"), "members")
    compared = _compare_blocks(unsure.join(against, "other"), cosine).where("links > 0")
    links = work.store(met.where("close").select("node", "other", F.col("size").alias("links")).union(compared), "links")

    roots = components(links.join(members.select("node", "ball"), "node").select("ball", "other").distinct(), work)
    rooted = balls.select("ball", "size", "first_id").join(roots.withColumnRenamed("node", "ball"), "ball", "left")
    rooted = work.store(rooted.withColumn("root", F.coalesce("root", "ball")), "rooted")
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    outside = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = (members.select("node", "ball").join(rooted.drop("first_id"), "ball").join(names, "root")
             .join(outside, "node", "left").join(nodes.select("node", "digest"), "node")
             .select("digest", "component_id", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    component = F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return described.select("id", "digest").join(work.store(named, "named"), "digest", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
