"""Quality rules from counts and from the distance to the corpus's languages.

Two histograms describe a text: how its characters fall into classes, and how
its words fall on the most common words of each language. Texts of a language
have similar histograms, so the Jensen-Shannon distance between a text's
histogram and a language's mean shows tables, shouting and symbol noise. A text
is compared with all languages and judged by the closest one; a text too short
for a stable histogram is not judged.

Everything is an expression on the row; only the references are aggregates.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import WorkTables

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Classes of characters beside small letters: capitals, digits and punctuation. The rest is the last class.
CLASSES = [r"\p{Lu}", r"\p{Nd}", r"[.,;:'\"()-]"]
REST = r"[\p{Lu}\p{Nd}.,;:'\"()-]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it in ``body`` as often as needed."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column, window: int) -> Column:
    """Words inside windows that occur twice or more.

    Most texts have no such window. For the others, the windows' hashes are
    sorted with their places, and the union of the repeated ones is measured.
    """
    def windows(hashes: Column) -> Column:
        return F.when(F.size(hashes) >= window, F.transform(
            F.sequence(F.lit(0), F.size(hashes) - window),
            lambda k: F.xxhash64(*[F.get(hashes, k + i) for i in range(window)]))).otherwise(F.array().cast("array<long>"))

    def covered(found: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(F.get(found, a)["hash"] == F.get(found, b)["hash"], F.lit(False))

        twice = F.filter(found, lambda _, k: same(k, k - 1) | same(k, k + 1))
        places = F.sort_array(F.transform(twice, lambda x: x["place"]))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - x, F.lit(window)))),
            F.lit(0), lambda a, b: a + b))

    def placed(found: Column) -> Column:
        return F.sort_array(F.transform(found, lambda x, k: F.struct(x.alias("hash"), k.alias("place"))))

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(_let(placed(found), covered)))


def text_counts(documents: DataFrame, text_column: str = "text", window: int = 5) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of whole texts, and the list ``_words``."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    counted = documents.select("*", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"))
    return counted.select(
        "*", F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words"), window).cast("long").alias("n_repeat_words"))


def _histogram(counts: list[Column]) -> Column:
    def shares(found: Column) -> Column:
        total = F.aggregate(found, F.lit(0), lambda a, b: a + b)
        return _let(total, lambda t: F.transform(found, lambda x: F.coalesce(
            F.try_divide(x.cast("double"), t.cast("double")), F.lit(0.0))))

    return _let(F.array(*counts), shares)


def _class_histogram(text: Column, characters: Column) -> Column:
    """Shares of the character classes among ``characters``, those in words. Most are small letters, so the
    others are counted in what is left without them."""
    def count(rest: Column, pattern: str) -> Column:
        return F.length(rest) - F.length(F.regexp_replace(rest, pattern + "+", ""))

    def counts(rest: Column) -> Column:
        other = [count(rest, pattern) for pattern in CLASSES]
        return _histogram([characters.cast("int") - F.length(rest), *other, F.length(F.regexp_replace(rest, REST, ""))])

    return _let(F.regexp_replace(text, r"[a-z\s\p{Ll}]+", ""), counts)


def _distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance of two histograms, from 0 to 1."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(a, b, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda s, x: s + x) / 2))


# The most common words of each language, as they stand inside a sentence.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "it", "that", "was", "for", "on", "with", "as", "be"],
    "fr": ["le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "qui", "est", "pour", "dans", "par"],
    "de": ["der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "dem", "nicht", "ein", "eine", "im", "ist"],
    "es": ["el", "los", "las", "y", "en", "que", "se", "del", "por", "con", "una", "su", "para", "es", "al"],
}


def _word_histogram(words: Column, common: list[str]) -> Column:
    """Shares of the common words among themselves: each becomes one character of a string, which is then counted.

    A text without any common word falls into a class of its own, the last one.
    """
    signs = [chr(0x30 + k) for k in range(len(common))]
    code = F.create_map(*[F.lit(x) for pair in zip(common, signs) for x in pair])
    coded = F.array_join(F.transform(F.filter(words, lambda w: w.isin(common)), lambda w: F.element_at(code, w)), "")
    return _let(coded, lambda s: _histogram(
        [*[F.octet_length(s) - F.octet_length(F.replace(s, F.lit(sign), F.lit(""))) for sign in signs],
         (F.octet_length(s) == 0).cast("int")]))


def _word_reference(mean: list[float]) -> list[float]:
    """A language's mean without the class of texts that have no common word, so that such a text shares nothing with it.

    If most texts of the language are in that class, the word lists do not cover it, and its mean stays as it is.
    """
    return [*mean[:-1], 0.0] if mean[-1] < 0.5 else mean


def judge_quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  language_column: str = "lang", common_words: dict[str, list[str]] | None = None,
                  least_characters: int = 200, least_words: int = 100, class_limit: float = 0.25,
                  word_limit: float = 0.75) -> DataFrame:
    """Count what the basic rules need and compare every text with the corpus's languages.

    Returns one row per input row: the id, the counts of ``text_counts``,
    ``base_failed`` (fewer than 10 words, or more than a fifth of them in
    repeated windows), ``class_distance`` and ``word_distance`` (to the closest
    language; null where a text has fewer than ``least_characters`` in words or
    ``least_words`` words; close to 1 where a long text has no common word) and
    ``kept``: neither failed nor beyond a limit.

    References are means over all long enough texts that name a language; there
    is one per language. Without any, only the basic rules decide. A null text
    counts as empty and fails. Other columns are ignored.
    """
    work = WorkTables(documents.sparkSession, "quality-rules")
    common = sorted({word for words in (common_words or COMMON_WORDS).values() for word in words})
    documents = documents.select(F.col(id_column).alias("_id"), F.col(language_column).cast("string").alias("_lang"),
                                 F.col(text_column).cast("string").alias("_text"))
    counted = text_counts(documents, "_text").select(
        "_id", "_lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.when(F.col("word_chars") >= least_characters, _class_histogram(F.col("_text"), F.col("word_chars"))).alias("classes"),
        F.when(F.col("n_words") >= least_words, _word_histogram(F.col("_words"), common)).alias("common"))
    counted = work.store(counted, "counted")

    def closest(histogram: str, size: int, reference: Callable[[list[float]], list[float]] = list) -> Column:
        means = (counted.where(F.col("_lang").isNotNull() & F.col(histogram).isNotNull()).groupBy("_lang")
                 .agg(F.array(*[F.avg(F.get(histogram, F.lit(k))) for k in range(size)]).alias("mean")).collect())
        references = [_distance(F.col(histogram), F.array(*map(F.lit, reference(row["mean"])))) for row in means]
        found = F.array_min(F.array(*references)) if references else F.lit(None).cast("double")
        return F.when(F.col(histogram).isNotNull(), found)

    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    judged = counted.withColumns({"base_failed": failed, "class_distance": closest("classes", len(CLASSES) + 2),
                                  "word_distance": closest("common", len(common) + 1, _word_reference)})
    near = ((F.coalesce("class_distance", F.lit(0.0)) <= class_limit)
            & (F.coalesce("word_distance", F.lit(0.0)) <= word_limit))
    return judged.select(F.col("_id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", (~F.col("base_failed") & near).alias("kept"),
                         "class_distance", "word_distance")
