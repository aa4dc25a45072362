"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import numpy as np

from mercator.llm import spelling

LETTERS = "abé"


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(texts, shortest=6, least=5, ratio=5):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = Counter(w.translate(lower) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in runs.items() if len(w) >= shortest and n >= least}
    near = {w: sorted((v for v in words if _near(v, w)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= ratio * words[w] else None for w in words}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", 4)  # so that groups span several tiles
    rng = random.Random(2)
    words = ["".join(rng.choices(LETTERS, k=rng.randint(4, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(400)], k=200)) for _ in range(60)]
    # A chain of forms, a long word with a slip, upper case, and letters of other scripts.
    texts += ["kolumne " * 200 + "kolumna " * 30 + "kolumba " * 5, "x" * 5000 + " " + "x" * 4999, "ÉTAGES étages " * 9]
    texts += [("lang" * 40 + " ") * 30, ("lang" * 39 + "lan ") * 6, None, "", "слово словом " * 9, texts[0]]
    documents = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    found = {tuple(row) for row in spelling.spelling_variants(documents).collect()}
    expected = _expected(texts)
    assert found == expected
    assert ("kolumba", "kolumna", "kolumne", 5, 1, 30) in found
    assert ("lang" * 39 + "lan", "lang" * 40, "lang" * 40, 6, 1, 30) in found


def test_tables_without_words(spark):
    for rows in ([], [(None,), ("",), ("short words only",)]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, "text string")).count() == 0


def test_prefix_and_suffix_may_overlap():
    words = [b"aaaaaa", b"aaaaaaa", b"aaaaaaaa", b"aaaaab"]
    i, j = spelling.near_places(words, np.zeros(4, np.int64))
    assert set(zip(i.tolist(), j.tolist())) == {(0, 1), (1, 2), (0, 3)}
