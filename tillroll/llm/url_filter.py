"""Accept or reject URLs by rules and by how their characters read.

Rules name a host and the start of a path. Where none fits, two character
models decide: one of the URLs that rules accept, one of those they reject.
Each gives a character's probability after up to three others, leaning on
shorter contexts where a longer one was rarely seen. The mean difference of the
log-probabilities per character is the score; the cut is the one that separates
accepted from rejected URLs best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import WorkTables

_SIZE = 40
_ORDER = 3
_BIN = 0.01
# Letters and the usual punctuation stand for themselves, digits are alike, 39 is anything else, 0 is before the start.
_SYMBOL = np.full(256, 39, np.int64)
_SYMBOL[[*b"abcdefghijklmnopqrstuvwxyz"]] = np.arange(1, 27)
_SYMBOL[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = np.arange(1, 27)
_SYMBOL[[*b"0123456789"]] = 27
_SYMBOL[[*b"./-_?=&#%:+"]] = np.arange(28, 39)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule like ``example.org/es/`` fits its host and all subdomains if the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def _grams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every character with the three before it as one number, and the URLs' bounds."""
    texts = [x.encode("utf-8", "replace") for x in urls.fill_null("").to_pylist()]
    symbols = _SYMBOL[np.frombuffer(b"".join(b"\0" * _ORDER + x for x in texts), np.uint8)]
    lengths = np.array([len(x) for x in texts], np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(bounds[-1]) + np.repeat((np.arange(len(texts)) + 1) * _ORDER, lengths)
    first = np.repeat(bounds[:-1], lengths)
    grams = symbols[at] if len(at) else at
    for back in range(1, _ORDER + 1):
        grams = grams + np.where(np.arange(bounds[-1]) - first >= back, symbols[at - back], 0) * _SIZE**back
    return grams, bounds


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Smooth gram counts: a context counts as much as the number of different characters seen after it."""
    counts = counts.reshape((_SIZE,) * (_ORDER + 1)).astype(np.float64)
    smooth = np.full(_SIZE, 1 / _SIZE)
    for order in range(_ORDER + 1):
        seen = counts.sum(axis=tuple(range(_ORDER - order)))
        weight = (seen > 0).sum(axis=-1, keepdims=True) + 1
        smooth = (seen + weight * smooth) / (seen.sum(axis=-1, keepdims=True) + weight)
    return np.log(smooth).ravel()


def _counts(urls: DataFrame) -> dict[str, np.ndarray]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts = np.array(batch.column(1).to_pylist(), dtype=object)
            for verdict in set(verdicts.tolist()):
                grams, _ = _grams(batch.column(0).filter(pa.array(verdicts == verdict)))
                found, times = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([verdict] * len(found), pa.string()), pa.array(found, pa.int64()),
                                                  pa.array(times, pa.int64())], ["verdict", "gram", "times"])

    found = (urls.mapInArrow(task, "verdict string, gram long, times long")
             .groupBy("verdict", "gram").agg(F.sum("times").alias("times")).toPandas())
    out = {verdict: np.zeros(_SIZE ** (_ORDER + 1)) for verdict in ("allow", "block")}
    for verdict, rows in found.groupby("verdict"):
        out[verdict][rows["gram"]] = rows["times"]
    return out


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Give every URL a verdict, ``allow`` or ``block``.

    ``rules`` maps texts like ``example.org/es/`` to verdicts. Returns one row
    per input row: the id, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``score``. The models learn from all URLs that a rule judges;
    what reaches the driver is at most one count per run of four characters. If
    rules accept or reject none, that side's model knows nothing and says so
    with equal probabilities.

    A null or empty URL that no rule fits is blocked. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"))
    urls = urls.select("*", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    work = WorkTables(pages.sparkSession, "url-filter")
    urls = work.store(urls.select("*", rule.alias("rule"), verdict.alias("ruled")), "ruled")
    counts = _counts(urls.where("ruled is not null and url is not null").select("url", "ruled"))
    ratio = (_log_probabilities(counts["allow"]) - _log_probabilities(counts["block"])).astype(np.float32)
    shared = pages.sparkSession.sparkContext.broadcast(ratio)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            grams, bounds = _grams(texts)
            sums = np.concatenate([[0.0], np.cumsum(shared.value[grams], dtype=np.float64)])
            yield pa.array((sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds)))

    scored = urls.withColumn("score", F.arrow_udf(score, "double")("url"))
    bins = (scored.where("ruled is not null").groupBy("ruled", F.floor(F.col("score") / _BIN).alias("bin"))
            .agg(F.count("*").alias("n")).toPandas())
    judged = F.when(F.coalesce(F.length("url"), F.lit(0)) == 0, "block").when(
        F.col("score") >= _best_cut(bins), "allow").otherwise("block")
    return scored.select(F.col("id").alias(id_column), "host", "path", "rule",
                         F.coalesce("ruled", judged).alias("verdict"), "score")


def _best_cut(bins) -> float:
    """The score from which on URLs are accepted, so that both kinds together lose the smallest shares."""
    tables = {verdict: rows.groupby("bin")["n"].sum() for verdict, rows in bins.groupby("ruled")}
    if set(tables) != {"allow", "block"}:
        return 0.0
    cuts = sorted(set(bins["bin"]) | {0})
    lost = [tables["allow"][tables["allow"].index < cut].sum() / tables["allow"].sum()
            + tables["block"][tables["block"].index >= cut].sum() / tables["block"].sum() for cut in cuts]
    best = min(lost)
    return float(min((cut for cut, x in zip(cuts, lost) if x <= best + 1e-12), key=abs)) * _BIN
