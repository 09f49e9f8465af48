"""Find passages that occurred before, in the same or another document.

Texts are cut into sentences at line ends and after single full stops, question
and exclamation marks. Case and white space do not count. The earliest occurrence
of a sentence, by document id and place, stays; later ones are repeats, and
neighbouring repeats form a passage. Passages keep their offsets in the
original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import chunks, in_small_batches, mix, words
from tillroll.llm.storage import WorkTables

_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".!?"]] = True
_FACTORS = np.random.RandomState(3).randint(1, 2**63, (2, 1024), dtype=np.int64).astype(np.uint64) | np.uint64(1)


def _sentences(documents: DataFrame) -> DataFrame:
    """(id, text key, unit, first word, words, start, end) of every sentence."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(1)):
                hashes, starts, ends, bounds = words(data, offsets)
                if not len(hashes):
                    continue
                breaks = np.concatenate([[0], np.cumsum(data == 10)])
                last = _STOP[data[ends - 1]] & ~_STOP[data[ends - 2]]  # not after "!!" or "..."
                last[:-1] |= breaks[starts[1:]] > breaks[ends[:-1]]
                last[bounds[1:][np.diff(bounds) > 0] - 1] = True
                stops = np.flatnonzero(last) + 1
                begins = np.concatenate([[0], stops[:-1]])
                sizes = stops - begins
                place = np.arange(len(hashes)) - np.repeat(begins, sizes)
                turn = (place >> 10).astype(np.uint64) + np.uint64(1)
                halves = [np.add.reduceat(hashes * factors[place & 1023] * mix(turn), begins) for factors in _FACTORS]
                units = np.stack([mix(x) for x in halves], axis=1)
                owner = np.searchsorted(bounds, begins, side="right") - 1
                letters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])  # bytes that start a character
                origin = letters[offsets[owner]]
                rows = pa.array(first + owner)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(2).take(rows), pa.array([x.tobytes() for x in units], pa.binary()),
                     pa.array(begins - bounds[owner]), pa.array(sizes), pa.array(letters[starts[begins]] - origin),
                     pa.array(letters[ends[stops - 1]] - origin)], ["id", "text_key", "unit", "word", "words", "start", "end"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(task, f"id {kind}, text_key long, unit binary, word long, words long, start long, end long")


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      least_words: int = 25, shortest: int = 4) -> DataFrame:
    """Return the passages of ``least_words`` or more words that repeat earlier text.

    One row per passage: the id, ``start`` and ``length`` in characters,
    ``words`` and ``first_id``, the smallest id that holds one of its sentences
    first. Sentences of fewer than ``shortest`` words continue a passage, whether
    they are repeated or stand between repeated ones, but do not make one alone.

    Null and empty texts have no passages. Rows that repeat an id and text count
    as one document, whose first occurrence stays; different texts without an id
    or with the same one are different documents. Null ids sort first. Other
    columns are ignored.
    """
    work = WorkTables(documents.sparkSession, "repeated-passages")
    documents = in_small_batches(documents).select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
        F.xxhash64(F.col(text_column).cast("string")).alias("text_key"))
    units = work.store(_sentences(documents), "sentences")
    repeated = (units.groupBy("unit").agg(F.count("*").alias("n"), F.min(F.struct("id", "text_key", "start")).alias("first"))
                .where("n > 1").select("unit", "first"))
    repeats = units.join(work.store(repeated, "repeated"), "unit").where(
        ~F.struct("id", "text_key", "start").eqNullSafe(F.col("first")))
    ordered = Window.partitionBy("id", "text_key").orderBy("word")
    gap = F.col("word") - F.lag(F.col("word") + F.col("words")).over(ordered)
    marked = repeats.withColumn("opens", F.coalesce(gap >= shortest, F.lit(True)).cast("int"))
    runs = marked.withColumn("run", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("id", "text_key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first.id").alias("first_id"),
        (F.max(F.col("word") + F.col("words")) - F.min("word")).alias("words"), F.max("words").alias("longest"))
        .where((F.col("words") >= least_words) & (F.col("longest") >= shortest))
        .select(F.col("id").alias(id_column), "start", (F.col("end") - F.col("start")).alias("length"), "words", "first_id"))


def remove_passages(documents: DataFrame, passages: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Cut passages out of the documents' texts; all rows and columns remain."""
    def without(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, cuts in columns:
            out = []
            for text, spans in zip(texts.to_pylist(), cuts.to_pylist()):
                if text is not None and spans:
                    kept, at = [], 0
                    for span in sorted(spans, key=lambda x: x["start"]):
                        kept.append(text[at:span["start"]])
                        at = max(at, span["start"] + span["length"])
                    text = "".join([*kept, text[at:]])
                out.append(text)
            yield pa.array(out, pa.string())

    cuts = passages.groupBy(F.col(id_column).alias("_id")).agg(F.collect_list(F.struct("start", "length")).alias("_cuts"))
    marked = in_small_batches(documents).join(cuts, F.col(id_column).eqNullSafe(F.col("_id")), "left")
    return marked.withColumn(text_column, F.arrow_udf(without, "string")(text_column, "_cuts")).select(*documents.columns)
