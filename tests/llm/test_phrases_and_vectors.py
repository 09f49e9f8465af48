"""Phrase mining, hard negatives and near-duplicate embeddings against brute-force versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives, near_vectors, phrases

NAN, INFINITY = float("nan"), float("inf")


def counted_phrases(rows, longest, least, covered, most):
    """What ``mine_phrases`` returns, from all phrases in memory."""
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = (text or "").translate({c: c + 32 for c in range(ord("A"), ord("Z") + 1)})
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i:i + k]) for i in range(len(found)) for k in range(1, longest + 1) if i + k <= len(found))
    out = []
    for lang, count in counts.items():
        chosen = {x: n for x, n in count.items() if len(x) > 1 and n >= least}
        longer = collections.Counter()
        for phrase, n in chosen.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i:i + size]] = max(longer[phrase[i:i + size]], n)
        ranked = []
        for phrase, n in chosen.items():
            if not longer[phrase] or longer[phrase] * 100 < covered * n:
                score, cut = min((2_000_000 * n // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -n, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        for rank, (score, n, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, phrase.decode(), -n, left, right, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def sentences():
    rng = random.Random(8)
    vocabulary = ["New", "york", "times", "a", "of", "the", "Über", "ünder", "日本", "x y", "STOP"]
    rows = []
    for k in range(150):
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"])
                       for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["de", "en", None, "und"]), text + rng.choice(["", "new york times", "of the"])))
    return [*rows, *rows[:20], ("de", None), (None, None), ("fr", ""), ("fr", " ,. "), ("en", "new york " * 3000)]


def test_phrases_equal_counting_everything(spark, sentences):
    documents = spark.createDataFrame([(*row, 1, "x", 5) for row in sentences], "lang string, text string, n long, phrase string, w1 int")
    for longest, least, most in ((4, 5, 2000), (3, 2, 7)):
        got = phrases.mine_phrases(documents, longest=longest, least=least, most=most)
        want = counted_phrases(sentences, longest, least, 80, most)
        assert want and sorted(map(tuple, got.collect())) == want


def test_long_text_is_cut_between_pieces(spark, monkeypatch):
    text = ("one two three four, " * 40 + "five six " * 30 + "\n") * 20
    rows = [("en", text), ("en", "one two"), ("en", "ü" * 3000), ("en", "one two three")]
    seen = []
    monkeypatch.setattr(phrases, "_RUN_BYTES", 1000)
    from pyarrow import RecordBatch, array

    batch = RecordBatch.from_arrays([array([x for x, _ in rows]), array([x for _, x in rows])], ["lang", "text"])
    for run, _ in phrases._runs(iter([batch])):
        for k, joined in enumerate(run.joined):
            seen.append((bytes(run.data[run.starts[k]:run.ends[k]]).decode(), bool(joined)))
    want = [(word, k + 1 < len(piece)) for _, x in rows for piece in map(str.split, re.split("[,\n]", x)) for k, word in enumerate(piece)]
    assert seen == want


def test_no_documents_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def odd_vectors(key):
    """Rows that take no part, from id ``key`` on."""
    odd = [None, [], [NAN, 1.0], [INFINITY] * 6, [None, *[1.0] * 5]]
    return [(key + k, k % 2, vector) for k, vector in enumerate(odd)]


def mined(rows):
    """Hard negatives from all scores in memory; rows are (id, label, vector)."""
    usable = [(key, label, np.floor(np.array(vector) * 256).astype(int)) for key, label, vector in rows
              if key is not None and label is not None and vector and None not in vector and np.isfinite(vector).all()]
    out = []
    for anchor, own, query in usable:
        if anchor % 10:
            continue
        scores = sorted((-int(query @ v), key, label) for key, label, v in usable if len(v) == len(query) and key != anchor)
        for down, positive, _ in [x for x in scores if x[2] == own][:5]:
            fits = [x for x in scores if x[2] != own and -30 * down <= -100 * x[0] <= -90 * down][:10]
            out += [(anchor, positive, rank, key, -down, -score) for rank, (score, key, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rng = np.random.RandomState(2)
    rows = [(k, int(rng.randint(3)), rng.randint(-2, 3, 6).astype(float).tolist()) for k in range(300)]  # many ties
    rows += [(k, None, [1.0] * 6) for k in (300, 301)] + [(None, 1, [1.0] * 6)] + odd_vectors(310)
    rows += [(k, k % 2, [0.0] * 6) for k in range(320, 340)] + [(k, k % 2, [float(k), 1.0]) for k in range(340, 360)]
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], "vec_id long, label int, embedding array<double>, id int, score int")
    monkeypatch.setattr(hard_negatives, "_ROW_BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "_ANCHOR_BLOCK", 7)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = mined(rows)
    assert any(x[4] == 0 for x in want) and sorted(map(tuple, got.collect())) == want
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def groups(rows, cosine):
    """{id: (links, smallest id reachable)} from all pairs."""
    usable = {key: np.array(v) / np.linalg.norm(v) for key, _, v in rows
              if v and None not in v and np.isfinite(v).all() and any(v)}
    near = {a: [b for b, y in usable.items() if b != a and len(x) == len(y) and x @ y >= cosine] for a, x in usable.items()}
    out = {}
    for key, _, _ in rows:
        reached, todo = {key}, [key]
        while todo:
            new = set(near.get(todo.pop(), [])) - reached
            reached |= new
            todo += new
        out[key] = (len(near.get(key, [])), min(reached))
    return out


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.RandomState(5)
    centres = rng.standard_normal((12, 32))
    rows = []
    for k in range(500):  # tight, loose and very loose groups, the first holding a third of all rows
        group = 0 if k % 3 == 0 else k % 12
        rows.append((k, 0, (centres[group] + rng.standard_normal(32) * (0.05, 0.12, 0.2)[group % 3]).tolist()))
    rows += [(500 + k, 0, [3 * x for x in rows[k][2]]) for k in range(20)] + [(520 + k, 0, rows[7][2]) for k in range(30)]
    rows += odd_vectors(560) + [(570, 0, [0.0] * 32), (571, 0, [1.0, 0.0]), (572, 0, [5.0, 0.1]), (573, 0, [2.0])]
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], "vec_id long, label int, embedding array<double>, node int, ball int")
    got = {x.vec_id: x for x in near_vectors.near_vectors(table).collect()}
    want = groups(rows, 0.95)
    assert len(got) == len(rows)
    links = sum(n for n, _ in want.values())
    assert all(got[key].n_links <= n for key, (n, _) in want.items())
    assert links > 10_000 and sum(x.n_links for x in got.values()) >= 0.97 * links
    assert np.mean([got[key].component_id == first for key, (_, first) in want.items()]) > 0.97
    assert all(x.kept == (x.component_id == x.vec_id) for x in got.values())


def test_index_finds_pairs_at_the_limit():
    rng = np.random.RandomState(9)
    for dimensions in (2, 8, 64, 300):
        points = near_vectors.reference_points(dimensions, 0.95, 8, 4)
        a = rng.standard_normal((1000, dimensions))
        b = rng.standard_normal((1000, dimensions))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b = 0.95 * a + (1 - 0.95 ** 2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
        shared = [len(set(x) & set(y)) for x, y in zip(near_vectors._nearest(a, points, 8), near_vectors._nearest(b, points, 8))]
        assert np.mean(np.array(shared) >= 4) >= 0.9


def test_repeated_rows_and_missing_ids_link(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0]), (None, [0.0, 1.0]), (4, None)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((x.vec_id or 0, x.n_links, x.component_id or 0, x.kept) for x in got) == [
        (0, 0, 0, True), (0, 2, 1, False), (1, 2, 1, True), (1, 2, 1, True), (4, 0, 4, True)]
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
