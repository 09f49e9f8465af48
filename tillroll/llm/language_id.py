"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Shifting the vectors of three
neighbouring letters by two, one and no places and multiplying them binds them
into the vector of a 3-gram; the sum over a text is its profile, and the sum
over all texts of a language is that language's prototype. A text belongs to
the language whose prototype has the largest cosine with its profile.

Profiles are sums, so the product of a profile and a prototype is a sum of one
number per 3-gram. These numbers are computed once for all 3-grams, and a text
then needs one table lookup for each of its 3-grams. Vectors of different
3-grams are orthogonal up to noise of ``1 / sqrt(dimensions)``, which gives the
length of a text's profile from its 3-gram counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import in_small_batches

_LETTER_BITS = 6
_LETTERS = 1 << _LETTER_BITS
_GRAMS = _LETTERS ** 3
_CHUNK_CHARS = 1 << 17

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages and, for every 3-gram and language, its share of the cosine."""

    languages: list[str]
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letter_slots() -> np.ndarray:
    """Slot of every 16-bit code point: 0 if it is no letter, a-z in 1-26, other letters share 27-63."""
    slots = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        if chr(code).isalpha():
            lower = ord(chr(code).lower()[0])
            slots[code] = lower - 96 if 97 <= lower <= 122 else 27 + lower % (_LETTERS - 27)
    return slots


def _slots(codes: np.ndarray) -> np.ndarray:
    slots = _letter_slots()[np.minimum(codes, 0xFFFF)]
    for code in np.unique(codes[codes > 0xFFFF]).tolist():
        slots[codes == code] = 27 + code % (_LETTERS - 27) if chr(code).isalpha() else 0
    return slots


def gram_counts(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Count letter 3-grams, in runs of whole texts.

    Yields (first text, text of each entry, 3-gram, count). Everything between
    two words counts as one blank; a text without letters has no entries.
    """
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size < _CHUNK_CHARS):
            size += len(texts[last] or "")
            last += 1
        run = [x or "" for x in texts[first:last]]
        slots = _slots(np.frombuffer("  ".join(["", *run, ""]).encode("utf-32-le", "replace"), np.uint32))
        owner = np.repeat(np.arange(len(run)), [len(x) + 2 for x in run])
        owner = np.concatenate([owner, [len(run), len(run)]])
        keep = slots > 0
        keep[1:] |= slots[:-1] > 0  # the first blank after a word
        keep[0] = True
        slots, owner = slots[keep].astype(np.int64), owner[keep]
        grams = (slots[:-2] << 2 * _LETTER_BITS) | (slots[1:-1] << _LETTER_BITS) | slots[2:]
        inner = slots[1:-1] > 0  # the letter in the middle says whose 3-gram it is
        keys, counts = np.unique((owner[1:-1][inner] * _GRAMS) | grams[inner], return_counts=True)
        yield first, keys // _GRAMS, keys % _GRAMS, counts
        first = last


def _bound_grams(dimensions: int) -> Iterator[np.ndarray]:
    """The vectors of all 3-grams, in blocks that share the first letter."""
    letters = np.random.RandomState(5).choice(np.array([-1, 1], np.int8), (_LETTERS, dimensions))
    pairs = (np.roll(letters, 1, axis=1)[:, None, :] * letters[None, :, :]).reshape(-1, dimensions)
    for letter in np.roll(letters, 2, axis=1):
        yield (pairs * letter).astype(np.float32)


def learn_profiles(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
                   dimensions: int = 2048) -> LanguageProfiles:
    """Build one prototype per language from all rows that name a language.

    Rows without text or language teach nothing. Counts enter by their square
    root, so frequent endings do not drown the rest. What reaches the driver is
    one count per language and 3-gram, at most 262,144 per language.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), dtype=object)
            for first, owner, gram, count in gram_counts(batch.column(0).to_pylist()):
                spoken = languages[first + owner]
                for language in set(spoken.tolist()):
                    total = totals.setdefault(language, np.zeros(_GRAMS))
                    here = spoken == language
                    total += np.bincount(gram[here], count[here], minlength=_GRAMS)
        for language, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(found), pa.string()), pa.array(found, pa.int32()),
                 pa.array(total[found].astype(np.int64))], ["language", "gram", "count"])

    known = in_small_batches(documents).select(F.col(text_column).cast("string"), F.col(language_column).cast("string"))
    counted = (known.dropna().mapInArrow(task, "language string, gram int, count long")
               .groupBy("language", "gram").agg(F.sum("count").alias("count")).toPandas())
    languages = sorted(set(counted["language"]))
    totals = np.zeros((_GRAMS, len(languages)), np.float32)
    totals[counted["gram"], [languages.index(x) for x in counted["language"]]] = np.sqrt(counted["count"])
    blocks = totals.reshape(_LETTERS, _LETTERS**2, len(languages))
    prototypes = np.zeros((dimensions, len(languages)), np.float32)
    for vectors, block in zip(_bound_grams(dimensions), blocks):
        prototypes += vectors.T @ block
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=0), 1e-9) * np.sqrt(dimensions)
    weights = np.concatenate([vectors @ prototypes for vectors in _bound_grams(dimensions)])
    return LanguageProfiles(languages, weights)


def identify_languages(documents: DataFrame, profiles: LanguageProfiles, text_column: str = "text",
                       language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the most similar language of every whole text and the cosine with it, from 0 to 1.

    A null text, a text without letters and any text where no language was
    learned get ``und`` and 0. Equal cosines go to the first language by name.
    All other columns stay as they are; columns that already have the names of
    the new ones are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast((profiles.languages, profiles.weights))

    def task(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, weights = shared.value
        names = pa.array([*languages, UNKNOWN], pa.string())
        for texts in columns:
            best = np.full(len(texts), len(languages))
            cosine = np.zeros(len(texts))
            for first, owner, gram, count in gram_counts(texts.to_pylist()) if languages else ():
                if not len(owner):
                    continue
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                products = np.add.reduceat(weights[gram] * count[:, None], starts, axis=0)
                length = np.sqrt(np.add.reduceat(count.astype(float) ** 2, starts))
                at = first + owner[starts]
                best[at] = products.argmax(axis=1)
                cosine[at] = np.clip(products.max(axis=1) / length, 0, 1)
            yield pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(cosine)], ["language", "score"])

    found = F.arrow_udf(task, "language string, score double")
    kept = [c for c in documents.columns if c not in (language, score)]
    marked = in_small_batches(documents).select(*kept, found(F.col(text_column).cast("string")).alias("_found"))
    return marked.select(*kept, F.col("_found.language").alias(language), F.col("_found.score").alias(score))
