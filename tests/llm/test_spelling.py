"""Spelling variants against plain comparison of all words."""

import random
import zlib

import pytest

from parcelcast.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    out = {}
    for word, n in words.items():
        near = sorted((-m, w) for w, m in words.items() if one_edit(word, w))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        out[word] = (form, n, len(near), words[form] if form else None)
    return out


def end(word, found):
    while found[word][0]:
        word = found[word][0]
    return word


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    made = {}
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(7, 10)))
        for _ in range(8):
            made[word] = rng.choice([2, 3, 20, 40, 500, 7000])
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + "b" + word[i:], word[:i] + "é" + word[i + 1:]])
    return made | {"aaaaaaa": 5, "aaaaaaaa": 5, "aaaaaaaaa": 60}


@pytest.mark.parametrize("slice_size", [50_000, 7])
def test_forms_equal_plain_comparison(spark, words, monkeypatch, slice_size):
    monkeypatch.setattr(spelling, "SLICE", slice_size)
    found = {r["word"]: r for r in spelling.variant_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    wanted = expected(words)
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in found.items()} == wanted
    assert {w: r["root"] for w, r in found.items()} == {w: end(w, wanted) for w in words}
    assert any(wanted[w][0] and wanted[wanted[w][0]][0] for w in words)  # Some chains have two steps.


def test_words_of_odd_documents(spark):
    long = "Überraschung Straßenbahn " * 4000
    rows = [(1, None), (2, ""), (3, "short words only"), (4, long), (4, long), (5, "ÀNDERUNG Anderung anderung-ANDERUNG x"), (6, "12 ×÷×÷×÷× 3")]
    got = {r["word"]: r["n"] for r in spelling.misspelt_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    counts = {}
    for doc, text in rows:
        run = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                run += c.lower() if c.isascii() else c
                continue
            if run:
                h = zlib.crc32(f"{doc}:{run}".encode())
                word = run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1:]
                counts[word] = counts.get(word, 0) + 1
            run = ""
    assert got == {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling.variant_forms(empty).collect() == []
