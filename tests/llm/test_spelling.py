"""Spelling groups against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from riskloom.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) < len(b):
        a, b = b, a
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def brute_force(words: dict[str, int]) -> set[tuple]:
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    form = {word: min(others, key=lambda o: (-words[o], o)) for word, others in near.items() if others}
    form = {word: other for word, other in form.items() if words[other] >= 10 * words[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(word, n, len(near[word]), form.get(word), words.get(form.get(word)), root(word)) for word, n in words.items()}


@pytest.mark.parametrize("cell, sample", [(30_000, 200_000), (60, 300)])
def test_groups_equal_brute_force(spark, monkeypatch, cell, sample):
    draw = random.Random(3)
    stems = ["".join(draw.choice(("an", "er", "it", "oñ", "s", "𝔘")) for _ in range(6)) for _ in range(60)]
    words = {}
    for stem in stems:
        words[stem] = draw.choice((2, 50, 4000))
        for _ in range(12):  # made-up mistakes, some of them made twice
            at, letter = draw.randrange(len(stem)), draw.choice("aeñ𝔘")
            wrong = draw.choice((stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:]))
            words[wrong] = draw.choice((2, 3, 40, 400))
    words |= {"a" * 300: 5, "a" * 301: 60, "a" * 302: 700, "b" * 200 + "\0": 2}
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", sample)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 8)
    found = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long").repartition(3))
    rows = found.collect()
    assert len(rows) == len(words)
    assert set(map(tuple, rows)) == brute_force(words)


def test_counting_leaves_out_short_and_rare_words(spark):
    rows = [("letters",), ("letters",), ("letter",), ("letter",), ("lettered",), (None,), ("",)]
    words = spelling.count_words(spark.createDataFrame(rows, "token string"), "token")
    assert [tuple(row) for row in words.collect()] == [("letters", 2)]
    assert spelling.group_variants(words.where("false")).count() == 0
