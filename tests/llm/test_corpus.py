"""Corpus operators against brute-force versions and on rows with nulls, repeats and clashing columns.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import (
    decontamination,
    language_id,
    near_duplicates,
    packing,
    quality_ranking,
    quality_rules,
    repeated_passages,
    similar_lines,
    url_filter,
    warc,
)

SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu", "da", "pe"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Documents with copies, near copies, nulls, empty and one-word texts."""
    rng = random.Random(4)
    out = [(k, "\n".join(sentence(rng, 30) for _ in range(rng.randint(1, 5)))) for k in range(40)]
    for k in range(40, 70):
        words = out[k % 5][1].split(" ")
        for _ in range(k % 4):
            words[rng.randrange(len(words))] = "other"
        out.append((k, " ".join(words)))
    return [*out, (70, None), (71, ""), (72, " \n "), (73, "one"), (74, "one"), (3, out[3][1]), (None, "lost id"), (None, None)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts, with columns that have the names of internal and result columns."""
    rows = [(key, text, "xx" if (key or 0) % 2 else None, 1, "a", 2.0) for key, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id int, node string, score double")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_near_duplicates_match_all_pairs(documents, texts):
    sets = []
    for _, text in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    expected = collections.Counter()
    for k, (key, _) in enumerate(texts):
        ids = [texts[j][0] for j in range(len(texts)) if group[j] == group[k] and texts[j][0] is not None]
        first = min(ids, default=None)
        expected[key, len(sets[k]), first, key == first] += 1
    found = near_duplicates.near_duplicates(documents)
    assert collections.Counter(map(tuple, found.collect())) == expected
    kept = near_duplicates.keep_one_per_group(documents, found)
    assert kept.columns == documents.columns
    assert kept.where("doc_id = 3").count() == 1


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_distances_and_segments(limit):
    rng = random.Random(limit)
    left = ["".join(rng.choices("abcé", k=rng.randint(0, 25))) for _ in range(400)]
    right = []
    for text in left:
        chars = list(text)
        for _ in range(rng.randint(0, 4)):
            place = rng.randint(0, len(chars))
            chars[place:place + rng.randint(0, 1)] = rng.choices("abcé", k=rng.randint(0, 1))
        right.append("".join(chars))
    true = [min(limit + 1, edit_distance(a, b)) for a, b in zip(left, right)]
    assert similar_lines.edit_distances(left, right, limit).tolist() == true
    keys = [similar_lines._Lines(side).keys(limit) for side in (left, right)]
    for k, distance in enumerate(true):
        if distance <= limit < min(len(left[k]), len(right[k])):
            short, long = sorted((0, 1), key=lambda side: len((left, right)[side][k]))
            assert set(keys[short][k][:limit + 1]) & set(keys[long][k][limit + 1:]) - {0}


def test_similar_lines(spark):
    rows = [(1, "the same line of text 11\nshort"), (2, "another one that is alone\nthe same line of text 12"),
            (3, "the same line of text 11"), (4, None), (5, ""), (None, "the same line of text 999")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_lines.similar_lines(documents)
    got = {(r.doc_id, r.line): (r.n_links, r.first_id, r.first_line, r.kept) for r in found.collect()}
    # The row without an id sorts first; its line is two edits from "11" and "12" plus one more character.
    assert got[1, 0][0] == 1 and got[2, 1][0] == 1 and got[3, 0][0] == 1
    assert got[1, 0][3] and not got[2, 1][3] and not got[3, 0][3]
    assert got[1, 1] == (0, 1, 1, True) and got[5, 0] == (0, 5, 0, True) and (4, 0) not in got
    cleaned = dict(similar_lines.remove_repeated_lines(documents, found, copied_share=0.6).select("doc_id", "text").collect())
    assert cleaned[2] == "another one that is alone" and cleaned[3] == rows[2][1] and cleaned[4] is None


def test_short_lines_repeat_too(spark):
    lines = ["Yes.", "No.", "", " ", "Yes.", "", " ", "No!", "nineteen characters", "nineteen characters.", "ninetoen charocters",
             "chapter ten", "chapterten", "chaptr  ten"]
    found = similar_lines.similar_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string"))
    rows = found.orderBy("line").collect()
    assert [r.line for r in rows if not r.kept] == [4, 9, 12]
    # Two edits are too many below 20 characters, and one is below 10.
    assert [r.n_links for r in rows] == [0] * 8 + [1, 1, 0, 1, 1, 0]


def test_lines_are_cut_from_documents_that_mostly_repeat(spark):
    rng = random.Random(12)
    lines = [sentence(rng, 12) for _ in range(12)]
    rows = [(1, lines[:4]), (2, lines[4:8]), (3, [lines[0], lines[5], lines[2], lines[8]]), (4, [lines[9]] * 5),
            (5, [*lines[:4], "new."]), (6, ["new.", lines[10]]), (7, [lines[1], lines[6]])]
    documents = spark.createDataFrame([(k, "\n".join(x)) for k, x in rows], "doc_id long, text string")
    found = dict(corpus_pipeline.without_repeated_lines(spark, documents, "").collect())
    # 3 repeats lines of two documents, 4 its own, 5 is a near copy of 1 with a line of its own, and nothing of 7 is new.
    assert found == {1: documents.first().text, 2: "\n".join(lines[4:8]), 3: lines[8], 4: lines[9], 5: "new.", 6: lines[10]}


def test_quality_counts_match_plain_python(documents, texts, spark):
    odd = [(100, "a b c d e f a b c d e g a b c d e"), (101, "x y\nx y\n\n\n#*|<\tz"), (102, "w " * 30)]
    rows = documents.select("doc_id", "text", "lang").union(spark.createDataFrame(
        [(*row, "xx") for row in odd], "doc_id long, text string, lang string"))
    expected = collections.Counter()
    for key, text in [*texts, *odd]:
        words = words_of(text)
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = collections.Counter(windows)
        inside = {k + i for k, window in enumerate(windows) if times[window] > 1 for i in range(5)}
        failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
        expected[key, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                 len(lines) - len(set(lines)), len(inside), failed] += 1
    found = quality_rules.judge_quality(rows)
    assert collections.Counter(tuple(row)[:7] for row in found.collect()) == expected
    assert found.where("kept and base_failed").count() == 0


def test_long_texts_without_common_words_are_rejected(spark):
    rng = random.Random(5)
    rows = [(k, " ".join(w + (" the" if n % 3 else " of and") for n, w in enumerate(sentence(rng, 80).split())), "en")
            for k in range(6)]
    rows += [(k, " ".join("q" + w for w in sentence(rng, 150).split()), lang) for k, lang in ((6, "en"), (7, None))]
    found = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = {r.doc_id: (r.base_failed, r.kept, r.word_distance > 0.9) for r in found.collect()}
    assert got[6] == got[7] == (False, False, True) and all(got[k][1] for k in range(6))
    # A language that the word lists do not cover is not held to them.
    other = spark.createDataFrame([(k, sentence(rng, 150), "xx") for k in range(4)], "doc_id long, text string, lang string")
    assert quality_rules.judge_quality(other).where("kept").count() == 4


def test_languages_of_held_out_texts(spark):
    rng = random.Random(9)
    letters = {"aa": "abcde", "bb": "cdefgé", "cc": "жзик"}
    rows = [(k, " ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(20)), lang)
            for k in range(120) for lang in letters]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(documents.where("doc_id < 60"))
    found = language_id.identify_languages(documents.where("doc_id >= 60"), profiles)
    assert found.where("lang = lang_pred and score between 0 and 1").count() >= 0.97 * 180
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("😀",)], "text string")
    assert {tuple(r) for r in language_id.identify_languages(odd, profiles).select("lang_pred", "score").collect()} == {("und", 0.0)}
    nothing = language_id.learn_profiles(documents.limit(0))
    assert language_id.identify_languages(documents, nothing).where("lang_pred <> 'und'").count() == 0


def test_packing_round_trip(documents, texts, spark):
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(
        [(200, "word " * 5000), (201, "a<|endoftext|>b")], "doc_id long, text string"))
    found = packing.pack_documents(rows, size=256, with_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for key, text in [(0, texts[0][1]), (70, None), (200, "word " * 5000), (201, "a<|endoftext|>b")]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = found[found.doc_id == key].sort_values("piece")
        assert np.concatenate(pieces.ids.tolist()).tolist() == ids
        assert pieces.start.tolist() == [0, *np.cumsum(pieces.length)[:-1]]
        assert pieces.ids_crc32.iloc[0] == zlib.crc32(np.array(ids[:pieces.length.iloc[0]], "<u4").tobytes())
    for _, group in found.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0, *np.cumsum(group.length)[:-1]] and group.length.sum() <= 256
    gaps: list[int] = []  # first fit by falling length, as a yardstick
    for length in sorted(found.length, reverse=True):
        place = next((k for k, gap in enumerate(gaps) if gap >= length), len(gaps))
        gaps[place:place + 1] = [(gaps[place] if place < len(gaps) else 256) - length]
    assert found.sequence_id.nunique() <= len(gaps)
    assert packing.fullest({7: 2, 5: 3, 3: 1}, 13) == {5: 2, 3: 1}


def test_tokens_of_very_long_white_space():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    text = "one" + " " * 1_500_000 + "two\n" + "\n" * 1_500_000
    ids = packing.token_ids(ranks, text)
    assert packing.encoding(ranks).decode(ids.tolist()) == text
    assert packing.encoding(ranks).encode(" two")[0] in ids


def test_search_finds_every_item_above_threshold():
    rng = random.Random(2)
    items = [(k, " ".join(rng.choices(SYLLABLES, k=rng.randint(4, 12)))) for k in range(150)]
    index = decontamination.build_index(items)
    for _ in range(100):
        terms = np.array(sorted(rng.sample(range(len(index.terms)), 40)))
        scores = np.zeros(len(items))
        for term in terms:
            span = slice(index.first[term], index.first[term + 1])
            scores[index.items[span]] += index.impacts[span]
        assert [item for item, _ in decontamination.search(index, terms, 0.3)] == np.flatnonzero(scores >= 0.3 - 1e-9).tolist()


def test_leaks_inside_long_texts(spark, documents):
    rng = random.Random(6)
    items = [(k, sentence(rng, 20) + " " + sentence(rng, 5)) for k in range(5)]
    rows = [(k, sentence(rng, 300)[:-1] + " " + text + " " + sentence(rng, 100)) for k, text in items]
    table = spark.createDataFrame([*items, (9, None), (10, "word")], "item_id long, text string")
    for size in (50_000, 3):
        found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), table, items_per_index=size)
        assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, k) for k in range(5)]
    assert decontamination.find_leaks(documents, table).count() == 0
    assert decontamination.find_leaks(documents, table.limit(0)).count() == 0


def test_repeated_passages_keep_offsets(spark):
    rng = random.Random(8)
    passage = " ".join(sentence(rng, 15) for _ in range(4))
    rows = [(k, f"{sentence(rng, 12)} {passage} {sentence(rng, 9)}") for k in range(6)] + [(9, sentence(rng, 60)), (10, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.repeated_passages(documents)
    texts = dict(rows)
    assert {r.doc_id: texts[r.doc_id][r.start:r.start + r.length] for r in found.collect()} == {k: passage for k in range(1, 6)}
    cleaned = dict(repeated_passages.remove_passages(documents, found).collect())
    assert passage in cleaned[0] and cleaned[1] == texts[1].replace(passage, "") and cleaned[10] is None


def test_archives_round_trip(spark, scratch_dir):
    rows = [(1, "http://a.org/x", "<p>é</p>"), (2, "http://a.org/y", "<p>é</p>"), (3, None, None), (4, "u\r\nWARC/1.1", ""),
            (5, "http://b.org/", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n"), (5, "http://b.org/", "z")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    got = {(r.metadata.fields["page-id"], r.response.payload_digest): r for r in warc.read_captures(spark, f"{scratch_dir}/warc").collect()}
    assert len(got) == len(rows)
    for key, _, html in rows:
        row = got[str(key), base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()]
        revisit = {1: "2", 3: "4"}.get(key)
        assert row.response.type == ("revisit" if revisit else "response") and row.request is not None
        assert row.metadata.fields.get("original-page-id") == revisit
        assert revisit or row.response.payload == (html or "")


def test_url_rules_and_model(spark):
    rng = random.Random(1)
    rules = {"org/": "allow", "bad.org/x": "block"}
    rows = [(k, f"https://www.good.org/news/{rng.randint(0, 99)}") for k in range(40)]
    rows += [(k + 40, f"https://bad.org/xxx-casino-{rng.randint(0, 99)}") for k in range(40)]
    rows += [(90, "http://m.com/news/5"), (91, "http://m.com/xxx-casino-7"), (92, None), (93, "no scheme"), (94, "HTTP://A.Org?x=/")]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert found[0].rule == "org/" and found[50].rule == "bad.org/x" and found[50].verdict == "block"
    assert found[90].verdict == "allow" and found[91].verdict == "block" and found[90].rule is None
    assert (found[92].host, found[92].verdict) == ("", "block") and found[93].path == ""
    assert (found[94].host, found[94].path, found[94].rule) == ("a.org", "", None)


def test_quality_ranking_on_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(k, sentence(rng, 40).upper() + "!!" if k % 4 == 0 else sentence(rng, 40)) for k in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(300)] + [(None, 1), (1, None)], "doc_id long, quality int")
    model = quality_ranking.learn_quality(documents.where("doc_id < 200"), labels)
    scored = quality_ranking.score_quality(documents.where("doc_id >= 200"), model)
    assert scored.where((F.col("score") >= 0.5) == (F.col("doc_id") % 4 > 0)).count() >= 95
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert len({r.score for r in quality_ranking.score_quality(odd, model).collect()}) == 1
    assert quality_ranking.learn_quality(documents, labels.limit(0)).scores(np.zeros((1, quality_ranking.FEATURES)))[0] == 0.5


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    for job in (near_duplicates.near_duplicates, similar_lines.similar_lines, quality_rules.judge_quality,
                repeated_passages.repeated_passages, packing.pack_documents):
        assert job(empty).count() == 0


def test_stages_tell_documents_apart_without_ids(spark, scratch_dir):
    rng = random.Random(15)
    texts = ["\n".join(sentence(rng, 15) for _ in range(4)) for _ in range(5)]
    leak = sentence(rng, 20) + " " + sentence(rng, 5)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    line = texts[0].split("\n")[0]
    # Without an id: a copy of document 1, a text with one of its lines, a leak and unique texts. Id 2 stands on two texts.
    rows = [(1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[2] + "\n" + line), (2, texts[3]), (2, texts[0]),
            (None, texts[4] + "\n" + leak)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")

    def left(stage):
        found = stage(spark, documents, scratch_dir)
        assert found.columns == documents.columns
        return sorted(r.text for r in found.collect())

    assert left(corpus_pipeline.without_near_duplicates) == sorted([*texts[:2], rows[3][1], texts[3], rows[6][1]])
    assert left(corpus_pipeline.without_benchmark_items) == sorted(text for _, text in rows[:-1])
    cut = left(corpus_pipeline.without_repeated_lines)
    lines = "\n".join(cut).split("\n")
    assert len(lines) == len(set(lines)) and set(lines) == set("\n".join(text for _, text in rows).split("\n"))


def test_short_texts_keep_their_language(spark):
    rng = random.Random(16)
    rows = [(k, sentence(rng, 200), "xx") for k in range(30)] + [(40, "Qy.", "xx"), (41, "12 | 13", "xx")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id for r in corpus_pipeline.recognised_language(spark, documents, "").collect()}
    assert found == {*range(30), 40}


def test_pipeline(spark, data_root):
    folder = f"{data_root}/odd"
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "language ID"
    found = corpus_pipeline.run(spark, folder)
    assert 0 < found.select("doc_id").distinct().count() <= spark.read.parquet(f"{folder}/documents.parquet").count()
