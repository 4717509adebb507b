"""Hard negatives against a plain ranking of all rows, on vectors made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from provider_analytics.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, id string"


def expected(rows: list[tuple]) -> set[tuple]:
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for anchor, label, vector in (r for r in rows if r[0] % 10 == 0):
        ranked = sorted((-dot(vector, v), i, other) for i, other, v in rows if i != anchor)
        for positive, i, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(j, -s) for s, j, other in ranked if other != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            found |= {(anchor, i, rank, j, -positive, s) for rank, (j, s) in enumerate(fits[:3], 1)}
    return found


def vectors(n: int, width: int, reach: int) -> list[tuple]:
    draw = random.Random(n)
    return [(i, draw.randrange(3), [draw.randint(-reach, reach) for _ in range(width)]) for i in range(n)]


@pytest.mark.parametrize("n, width, reach", [(400, 3, 3), (120, 8, 1000), (60, 2, 1 << 29)])
def test_equals_ranking_of_all_rows(spark, monkeypatch, n, width, reach):
    for name, value in (("TREE_ROWS", 64), ("LEAF_ROWS", 4), ("FAN_OUT", 3), ("ANCHOR_BLOCK", 7)):
        monkeypatch.setattr(hard_negatives, name, value)
    # A third of the rows are copies of one vector, with many ties.
    rows = [(i, label, vector if i % 3 else [2] * width) for i, label, vector in vectors(n, width, reach)]
    odd = [(None, 1, [1] * width, "x"), (n + 10, None, [1] * width, "x"), (n + 20, 1, None, "x"), (n + 30, 1, [None] * width, "x"), (*rows[0], "x")]
    frame = spark.createDataFrame([*[(*r, "x") for r in rows], *odd], SCHEMA)
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected(rows))


def test_short_vectors_count_as_filled_up(spark):
    rows = [(0, 1, [4, 1]), (1, 1, [10]), (2, 2, [5, 3]), (3, 2, []), (4, 2, [9, 9])]
    found = hard_negatives.hard_negatives(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 40, 23)]


def test_empty_tables_and_unusable_components(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    floats = spark.createDataFrame([([0.5, -0.3],), ([float("nan")],), ([float("-inf")],), ([None],), (None,)], "v array<float>")
    assert [r[0] for r in floats.select(hard_negatives.whole_vectors(F.col("v"), 10)).collect()] == [[5, -4], None, None, None, None]


def test_tiles_hold_every_row_once():
    points = np.random.default_rng(1).integers(0, 50, (1000, 5))
    assert sorted(hard_negatives.tiled(points, 16)) == list(range(1000))
