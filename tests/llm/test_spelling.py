"""Spelling variants against a plain comparison of all pairs, on words made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from provider_analytics.llm import spelling, tables


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(words: list[str], min_length: int, min_count: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_length and n >= min_count}
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def corpus() -> list[str]:
    draw = random.Random(3)
    stems = ["".join(draw.choices("abcé", k=draw.randint(1, 9))) for _ in range(150)]
    words = []
    for stem in stems:
        words += [stem] * draw.choice([1, 3, 8, 30])
        at = draw.randrange(len(stem) + 1)
        words += [stem[:at] + draw.choice("abz") + stem[at:]] * draw.choice([0, 3, 4])
        words += [stem[:at] + stem[at + 1 :]] * draw.choice([0, 3, 9])
    # Chains of forms, one very long word, and a word that only repeats one letter.
    words += ["chains"] * 40 + ["chain"] * 20 + ["chai"] * 10 + ["hai"] * 5
    return words + ["x" * 3000] * 3 + ["x" * 2999 + "y"] * 9 + ["aaaaaaaaaaaaaaa"] * 3 + ["aaaaaaaaaaaaaaaa"] * 3


@pytest.mark.parametrize("min_length, min_count", [(5, 3), (1, 1)])
def test_equals_comparison_of_all_pairs(spark, min_length, min_count):
    words = corpus()
    rows = spark.createDataFrame([*[(w, 1) for w in words], (None, 1), ("", 1)], "word string, n int")
    found = spelling.spelling_forms(rows, min_length, min_count)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == expected(words, min_length, min_count)


def test_frequent_grams_grow(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FREQUENT_FROM", 2)
    words = corpus()
    rows = spark.createDataFrame([(w,) for w in words], "word string")
    assert {tuple(r) for r in spelling.spelling_forms(rows).collect()} == expected(words, 5, 3)


def test_words_are_runs_of_letters(spark):
    texts = ["Straße ÉCOLE école42Wörter o'clock-TIMES", None, "", "été\nshort long-ish", "Ünicode ÿÿÿÿÿ łódźkie"]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    low = lambda s: "".join(c.lower() if c < "\x80" else c for c in s)
    found = Counter((r.doc_id, r.word) for r in spelling.words_of(rows).collect())
    assert found == Counter((i, low(w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]{5,}", t or ""))


def test_empty_table(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string")).collect() == []


def test_lists_of_grams_are_not_broadcast(spark, capsys):
    counts = tables.written(spark.createDataFrame([("spelling", 9), ("speling", 3)], "word string, n long"), "test-words")
    near = spelling.near_words(counts)
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(r) for r in near.collect()} == {("spelling", "speling", 3), ("speling", "spelling", 9)}
