"""Similar lines against all pairs, passages with short sentences, and rows without ids. All texts are made up."""

from __future__ import annotations

import random

from tillroll.llm import repeated_passages, similar_lines, warc


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_are_linked_whatever_letters_differ(spark):
    rng = random.Random(12)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789ßü "
    lines = []
    for letter in letters:  # a line, and it with this letter added, put in place of another or both
        line = "".join(rng.choices(letters, k=rng.randint(22, 40))).strip() + "."
        at = rng.randrange(1, len(line) - 1)
        lines += [line, line[:at] + letter + line[at:], line[:at] + letter + line[at + 1:], line[:at] + letter + letter + line[at:]]
    lines = list(dict.fromkeys(lines))
    near = {a: {b for b in lines if b != a and abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2} for a in lines}
    found = similar_lines.similar_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).collect()
    assert {lines[r.line]: r.n_links for r in found} == {a: len(b) for a, b in near.items()}


def test_lines_with_many_near_copies_keep_their_links(spark):
    rng = random.Random(5)
    lines = []
    for _ in range(45):  # one word of a line is another one each time, and that line also occurs with up to three edits
        parts = "the offer ends soon and prices may change".split()
        parts[rng.randrange(len(parts))] = "".join(rng.choices("abcdefghijklmnop", k=5))
        line = copy = " ".join(parts)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(1, len(copy) - 1)
            copy = copy[:at] + rng.choice(["", "x", "yz"]) + copy[at + rng.randint(0, 1):]
        lines += [line, copy]
    lines = list(dict.fromkeys(lines))
    near = {a: sum(b != a and abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2 for b in lines) for a in lines}
    assert len(lines) > 80 and sum(near.values()) > 40
    found = similar_lines.similar_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).collect()
    assert {lines[r.line]: r.n_links for r in found} == near


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(count)) + "."


def test_short_sentences_continue_a_passage(spark):
    rng = random.Random(3)
    passage = " ".join(words(rng, k) for k in (24, 3, 3, 24))
    rows = [(k, f"{words(rng, 9)} {passage} {words(rng, 9)}") for k in range(3)] + [(7, "Yes. No. Yes. " * 40)]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.words, rows[r.doc_id][1][r.start:r.start + r.length] == passage) for r in found) == [
        (1, 54, True), (2, 54, True)]


def test_documents_without_ids_are_told_apart(spark):
    rng = random.Random(4)
    first, second = words(rng, 14), words(rng, 14)
    rows = [(None, first), (None, second), (None, f"{first} {words(rng, 30)}"), (None, f"{words(rng, 14)} {second}")]
    assert repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


def test_every_page_is_a_capture(spark, scratch_dir):
    rows = [(None, "http://a.org/1", "x"), (None, "http://a.org/2", "x"), (None, "http://a.org/2", "x"), (3, "u", "x"), (3, "u", "x"), (1, "v", "x")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    found = warc.read_captures(spark, f"{scratch_dir}/warc").collect()
    assert sorted(r.response.target_uri for r in found) == sorted(url for _, url, _ in rows)
    kinds = {r.capture_id: r.response for r in found}
    revisit = next(r for r in kinds.values() if r.type == "revisit")
    assert revisit.target_uri == "v" and kinds[revisit.refers_to].target_uri == "u"
