"""Find lines that repeat with at most a few edits, and remove them from documents.

If a line is cut into one segment more than edits are allowed, a line that
close to it keeps at least one segment unchanged, near the segment's place.
Every distinct line puts its segments into an index, keyed by line length,
segment number and content, and looks up its own substrings that could be a
segment of a line as long as itself or a little shorter. Pairs that meet are
verified with a bit-parallel edit distance that keeps only the band of the
matrix that can matter. Short lines may differ by fewer edits and have
accordingly fewer and longer segments; the shortest must be equal.

Equal lines are one line here, so their number does not matter to the join.
Where many lines share a segment, as copies of a page with a few other words
do, each is first compared with one of them, the centre. How much of the centre
a line follows from either end without an edit, and how much with all allowed
edits, gives two ranges. Close lines have overlapping ranges: what one follows
exactly, the other must reach with the edits between the two. So only lines
that leave the centre at about the same places meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import in_small_batches, mix
from tillroll.llm.components import components
from tillroll.llm.storage import WorkTables

_CHUNK_CHARS = 1 << 17
_CROWD = 32  # lines with one segment in common; more of them are told apart by their centre
_PLACES = 64  # parts of a centre in which lines can leave it
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.array([x for x in range(0x3001) if chr(x).isspace()], np.uint32)



def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Lines:
    """The lines of a run of texts, with hashes of any of their substrings."""

    def __init__(self, texts: list[str]):
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
        breaks = np.flatnonzero(codes == 10)
        self.starts = np.concatenate([[0], breaks[:-1] + 1]).astype(np.int64)
        self.lengths = breaks - self.starts
        firsts = np.cumsum([0, *(len(x) + 1 for x in texts)])[:-1]
        self.owners = np.searchsorted(firsts, self.starts, side="right") - 1
        self.offsets = self.starts - firsts[self.owners]
        self.numbers = np.arange(len(breaks)) - np.searchsorted(self.owners, self.owners)
        values = mix(codes.astype(np.uint64) + np.uint64(1))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(codes)))])
        self._back = _powers(_INVERSE, len(codes) + 1)
        kinds = np.where(codes == 10, np.uint32(0), np.uint32(1) << (values >> np.uint64(59)).astype(np.uint32))
        self.blank = np.logical_and.reduceat(np.isin(codes, _SPACES), self.starts)
        self.letters = np.bitwise_xor.reduceat(kinds, self.starts).astype(np.int64)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._back[starts]

    def ids(self) -> list[bytes]:
        """128 bits that stand for a line's text."""
        whole = self.hashes(self.starts, self.lengths)
        half = self.hashes(self.starts, self.lengths // 2)
        both = np.stack([mix(whole + self.lengths.astype(np.uint64)), mix(half ^ mix(whole ^ np.uint64(77)))], axis=1)
        return [row.tobytes() for row in both]

    def keys(self, edits: int, sizes: tuple[float, float] = (0, np.inf)) -> np.ndarray:
        """One row per line: its own segments, then the substrings to look up; 0 where there is none.

        Only lines with a length in ``sizes``, end excluded, have segments and are looked up.
        """
        columns = []
        for shorter in [None, *range(edits + 1)]:
            size = self.lengths - (shorter or 0)
            short, longer = size // (edits + 1), size % (edits + 1)
            for k in range(edits + 1):
                place = k * short + np.maximum(0, k - (edits + 1 - longer))
                length = short + (k >= edits + 1 - longer)
                for move in [0] if shorter is None else _moves(edits, shorter, k):
                    at = place + move
                    fits = (sizes[0] <= size) & (size < sizes[1]) & (short > 0) & (at >= 0) & (at + length <= self.lengths)
                    found = self.hashes(self.starts + np.where(fits, at, 0), np.where(fits, length, 0))
                    found = mix(mix(found + size.astype(np.uint64)) + np.uint64(k))
                    columns.append(np.where(fits, found, np.uint64(0)))
        return np.stack(columns, axis=1).view(np.int64)


def _moves(edits: int, shorter: int, k: int) -> range:
    """How far segment ``k`` can have moved in a line that is longer by ``shorter``.

    Seen from the left end at most k edits precede it, seen from the right end
    at most ``edits - k`` follow it, or an earlier or later segment matches too.
    """
    return range(max(-k, shorter - (edits - k)), min(k, shorter + edits - k) + 1)


def _runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, _Lines]]:
    """Cut a column into runs of whole texts; yields (row of each text, lines). Nulls have no lines."""
    rows, run, size = [], [], 0
    for row, text in enumerate(texts.to_pylist()):
        if text is None:
            continue
        rows.append(row)
        run.append(text)
        size += len(text)
        if size >= _CHUNK_CHARS:
            yield np.array(rows), _Lines(run)
            rows, run, size = [], [], 0
    if run:
        yield np.array(rows), _Lines(run)


def _all_lines(documents: DataFrame) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, lines in _runs(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows[lines.owners])), pa.array(lines.numbers),
                     pa.array(lines.offsets), pa.array(lines.lengths), pa.array(lines.blank),
                     pa.array(lines.ids(), pa.binary())],
                    ["id", "line", "start", "length", "blank", "line_id"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(task, f"id {kind}, line long, start long, length long, blank boolean, line_id binary")


def _present(keys: np.ndarray) -> pa.ListArray:
    """The keys of every row that are not 0."""
    ends = np.cumsum([0, *np.count_nonzero(keys, axis=1)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, keys[keys != 0])


def _line_keys(documents: DataFrame, edits: int, shortest: int) -> DataFrame:
    """Segments and look-ups of all lines that may differ from another line; see ``similar_lines``."""
    least = [-(-k * shortest // edits) for k in range(1, edits + 1)]  # length from which k edits may be
    steps = list(zip(range(1, edits + 1), zip(least, [*least[1:], np.inf]))) or [(0, (np.inf, np.inf))]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, lines in _runs(batch.column(1)):
                found = [(k, lines.keys(k, sizes)) for k, sizes in steps]
                own = np.concatenate([keys[:, :k + 1] for k, keys in found], axis=1)
                probes = np.concatenate([keys[:, k + 1:] for k, keys in found], axis=1)
                some = probes.any(axis=1) & ~lines.blank
                ids = [x for x, fits in zip(lines.ids(), some.tolist()) if fits]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.binary()), pa.array(lines.letters[some]), _present(own[some]), _present(probes[some])],
                    ["line_id", "letters", "own", "probes"])

    return documents.mapInArrow(task, "line_id binary, letters long, own array<long>, probes array<long>")


def edit_distances(left: list[str], right: list[str], limit: int) -> np.ndarray:
    """Edit distances of many pairs at once; ``limit + 1`` stands for anything larger.

    Column by column, one word per pair holds the vertical differences in the
    band of ``2 * limit + 1`` diagonals as bits.
    """
    sizes = np.array([[len(a), len(b)] for a, b in zip(left, right)]).reshape(-1, 2)
    out = np.full(len(left), limit + 1)
    close = np.flatnonzero(abs(sizes[:, 0] - sizes[:, 1]) <= limit)
    order = close[np.argsort(sizes[close, 1], kind="stable")]
    first = 0
    while first < len(order):  # pairs of similar length together, about a million characters at a time
        some = order[first:first + max(1, 1_000_000 // (int(sizes[order[min(first + 1000, len(order) - 1)], 1]) + 1))]
        out[some] = _band([left[k] for k in some], [right[k] for k in some], sizes[some], limit)
        first += len(some)
    return out


def _band(left: list[str], right: list[str], sizes: np.ndarray, limit: int) -> np.ndarray:
    width, columns = 2 * limit + 1, int(sizes[:, 1].max())
    a = np.zeros((columns + width + limit, len(left)), np.uint32)
    b = np.full((columns, len(left)), 0xFFFFFFFF, np.uint32)
    for k, (x, y) in enumerate(zip(left, right)):
        a[limit:limit + len(x), k] = np.frombuffer(x.encode("utf-32-le", "replace"), np.uint32) + 1
        b[:len(y), k] = np.frombuffer(y.encode("utf-32-le", "replace"), np.uint32) + 1
    full = np.int64((1 << width) - 1)
    up = np.full(len(left), full >> limit << limit)  # rows from 1 on are one more than the row above
    down = np.zeros(len(left), np.int64)
    diagonal = limit + sizes[:, 0] - sizes[:, 1]
    score = np.maximum(0, sizes[:, 0] - sizes[:, 1])
    for j in range(columns):
        same = np.zeros(len(left), np.int64)
        for k in range(width):
            same |= (a[j + k] == b[j]).astype(np.int64) << k
        equal = ((((same & up) + up) ^ up) | same | down) & full
        right_up = (down | ~(equal | up)) & full
        right_down = equal & up
        score += np.where(j < sizes[:, 1], 1 - (equal >> diagonal & 1), 0)
        up = (right_down | ~(equal >> 1 | right_up)) & full
        down = equal >> 1 & right_up
    return np.minimum(score, limit + 1)


def _close_pairs(pairs: DataFrame, limit: int, shortest: int) -> DataFrame:
    def distance(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in columns:
            yield pa.array(edit_distances(left.to_pylist(), right.to_pylist(), limit), pa.int32())

    length = F.least(F.length("text_a"), F.length("text_b"), F.lit(shortest))
    return pairs.withColumn("distance", F.arrow_udf(distance, "int")("text_a", "text_b")).where(
        F.col("distance") * shortest <= length * limit)


def _texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of every wanted line (node, line_id, id, start, length)."""
    def same(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, ids in columns:
            texts = texts.to_pylist()
            found = _Lines([text.replace("\n", " ") for text in texts]).ids() if texts else []
            yield pa.array([a == b and "\n" not in text for a, b, text in zip(found, ids.to_pylist(), texts)], pa.bool_())

    wanted = wanted.withColumnRenamed("id", "wanted")
    found = documents.join(wanted, F.col("id").eqNullSafe(F.col("wanted"))).select(
        "node", "line_id", F.expr("substring(text, int(start) + 1, int(length))").alias("text"))
    return found.where(F.arrow_udf(same, "boolean")("text", "line_id")).dropDuplicates(["node"]).select("node", "text")


def _members(distinct: DataFrame, work: WorkTables) -> DataFrame:
    """The lines (node, letters, owner) of every segment that several lines share, and their number ``n``.

    An owner has the segment as its own; the others have it as a substring to look up.
    """
    looked_up = distinct.select("node", "letters", "own", F.explode("probes").alias("key")).select(
        "node", "letters", "key", F.array_contains("own", F.col("key")).alias("owner"))
    shared = (looked_up.groupBy("key").agg(F.count("*").alias("n"), F.max("owner").alias("owned"))
              .where("n > 1 and owned").select("key", "n"))
    return work.store(looked_up.join(work.store_side(shared, "shared"), "key"), "members")


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many letters two texts have in common at their start."""
    size = min(len(a), len(b))
    differ = a[:size] != b[:size]
    first = int(differ.argmax()) if size else 0
    return first if size and differ[first] else size


def reach(centre: np.ndarray, line: np.ndarray, edits: int) -> tuple[int, int]:
    """How much of the centre's start equals a start of the line, without edits and with that many."""
    exact = _same(centre, line)
    ends = {0: exact}  # by how far the line is ahead of the centre
    for _ in range(edits):
        moved = {}
        for ahead, end in ends.items():
            for to, at in ((ahead, end + 1), (ahead + 1, end), (ahead - 1, end + 1)):
                if at <= len(centre) and 0 <= at + to <= len(line):
                    moved[to] = max(moved.get(to, 0), at)
        ends = {**ends, **{to: at + _same(centre[at:], line[at + to:]) for to, at in moved.items()}}
    return exact, max(ends.values())


def _candidates(members: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """Pairs of lines that share a segment and, where many do, leave their centre at about the same places."""
    def ranges(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for centres, lines in columns:
            out = []
            for pair in zip(centres.to_pylist(), lines.to_pylist()):
                a, b = (np.frombuffer(x.encode("utf-32-le", "replace"), np.uint32) for x in pair)
                out.append([*reach(a, b, edits), *reach(a[::-1], b[::-1], edits), len(a) // _PLACES + 1])
            yield pa.array(out, pa.list_(pa.int32()))

    few = members.where(F.col("n") <= _CROWD).select(
        "node", "letters", "owner", "key", F.array(*map(F.lit, (0, 0, 0, 0, 1))).alias("r"), F.lit(0).alias("left"), F.lit(0).alias("right"))
    crowded = members.where(F.col("n") > _CROWD)
    centres = (crowded.where("owner").groupBy("key").agg(F.min("node").alias("node"))
               .join(texts, "node").select("key", F.col("text").alias("centre")))
    many = (crowded.join(texts, "node").join(centres, "key")
            .withColumn("r", F.arrow_udf(ranges, "array<int>")("centre", "text")).drop("centre", "text")
            .withColumn("left", F.explode(F.expr("sequence(int(r[0] div r[4]), int(r[1] div r[4]))")))
            .withColumn("right", F.explode(F.expr("sequence(int(r[2] div r[4]), int(r[3] div r[4]))")))
            .select("node", "letters", "owner", "key", "r", "left", "right"))
    placed = few.union(many)
    x, y = placed.where("owner").alias("x"), placed.alias("y")
    once = (F.col("x.node") > F.col("y.node")) | (~F.col("y.owner") & (F.col("x.node") != F.col("y.node")))
    # Ranges must overlap; those that do so in several places count in the first.
    once &= F.expr("x.r[0] <= y.r[1] and y.r[0] <= x.r[1] and x.r[2] <= y.r[3] and y.r[2] <= x.r[3]"
                   " and x.left = greatest(x.r[0], y.r[0]) div x.r[4] and x.right = greatest(x.r[2], y.r[2]) div x.r[4]")
    # An edit changes whether a letter's count is odd for two letters at most.
    alike = F.bit_count(F.col("x.letters").bitwiseXOR(F.col("y.letters"))) <= 2 * edits
    return (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.left") == F.col("y.left"))
                    & (F.col("x.right") == F.col("y.right")) & once & alike)
            .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct())


def similar_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", edits: int = 2,
                  shortest: int = 20) -> DataFrame:
    """Group lines that differ by at most ``edits`` characters, directly or through other lines.

    Returns one row per line of every text: the id, ``line`` (from 0),
    ``start`` and ``length`` in characters, ``n_links`` (how many other distinct
    lines are that close), ``first_id`` and ``first_line`` (where the group
    occurs first, by id and line) and ``kept`` (whether that is here). If one of
    two lines has fewer than ``shortest`` characters, its share of that length
    is the share of ``edits`` they may differ by, rounded down: with the default
    values one from 10 characters on, and none below. Blank lines separate
    others and are always kept.

    A null text has no lines, an empty one has one empty line. Rows that repeat
    an id and text keep the same lines. Null ids sort first. Other columns are
    ignored.
    """
    work = WorkTables(documents.sparkSession, "similar-lines")
    documents = in_small_batches(documents).select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    lines = work.store(_all_lines(documents), "lines")
    distinct = (_line_keys(documents, edits, shortest).groupBy("line_id")
                .agg(F.first("letters").alias("letters"), F.first("own").alias("own"),
                     F.array_distinct(F.first("probes")).alias("probes"))
                .withColumn("node", F.monotonically_increasing_id()))
    distinct = work.store(distinct, "distinct")

    members = _members(distinct, work)
    firsts = work.store(lines.groupBy("line_id").agg(F.min(F.struct("id", "line", "start", "length")).alias("first")), "firsts")
    named = distinct.select("node", "line_id").join(members.select("node").distinct(), "node", "left_semi")
    named = work.store(named.join(firsts, "line_id"), "named")
    texts = work.store(_texts(documents, work.store_side(named.select("node", "line_id", "first.*"), "wanted")), "texts")
    pairs = work.store(_candidates(members, texts, edits), "pairs")
    links = _close_pairs(
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"), edits, shortest)
    links = work.store(links.select("a", "b"), "links")

    counts = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    grouped = named.join(components(links, work), "node").join(counts, "node")
    heads = grouped.groupBy("root").agg(F.min("first").alias("head"))
    grouped = work.store_side(grouped.join(heads, "root").select("line_id", "n_links", "head"), "grouped")
    classes = firsts.join(grouped, "line_id", "left").select(
        "line_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("head", "first").alias("head"))
    here = F.col("id").eqNullSafe(F.col("head.id")) & (F.col("line") == F.col("head.line"))
    return lines.join(classes, "line_id").select(
        F.col("id").alias(id_column), "line", "start", "length", "n_links", F.col("head.id").alias("first_id"),
        F.col("head.line").alias("first_line"), (here | F.col("blank")).alias("kept"))


def remove_repeated_lines(documents: DataFrame, lines: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text", copied_share: float = 1.0) -> DataFrame:
    """Take the lines that are not kept out of the documents' texts.

    ``lines`` is a result of ``similar_lines`` for these documents. A lower
    ``copied_share`` leaves documents as they are if more than that share of
    their characters would go; by default every document is cut.
    All columns and rows remain; texts without repeated lines do not change.
    Ids must tell different texts apart; where they may not, a struct of the id
    and a hash of the text can be the id column here and there.
    """
    gone = F.when(~F.col("kept"), F.col("length"))
    work = WorkTables(documents.sparkSession, "repeated-lines")
    cuts = (lines.groupBy(F.col(id_column).alias("_id"))
            .agg(F.collect_set(F.when(~F.col("kept"), F.col("line"))).alias("_gone"),
                 F.sum(gone).alias("_lost"), F.sum("length").alias("_all"))
            .where(F.col("_lost") <= F.col("_all") * copied_share).select("_id", "_gone"))

    def without(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, gone in columns:
            out = []
            for text, numbers in zip(texts.to_pylist(), gone.to_pylist()):
                if numbers:
                    numbers = set(numbers)
                    text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in numbers)
                out.append(text)
            yield pa.array(out, pa.string())

    cuts = work.store(cuts, "cuts")
    numbers = cuts.agg(F.sum(F.size("_gone") + 2)).first()[0] or 0
    if numbers <= 4_000_000:  # 32 MB; more cuts are joined by shuffle
        cuts = F.broadcast(cuts)
    marked = in_small_batches(documents).join(cuts, F.col(id_column).eqNullSafe(F.col("_id")), "left")
    return marked.withColumn(text_column, F.arrow_udf(without, "string")(text_column, "_gone")).select(*documents.columns)
