"""Hard negatives and packed products against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayledger.llm import hard_negatives as module
from wayledger.llm.hard_negatives import Packing, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, step):
    def usable(r):
        return None not in r and all(x is not None and math.isfinite(x) for x in r[1])

    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in filter(usable, rows)]
    result = []
    for i, v, label in rows:
        if i % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, other) for j, w, other in rows if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(n, k) for n, k, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            result += [(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(fit, 1)]
    return sorted(result)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_brute_force(spark, monkeypatch, small_blocks):
    """With many equal vectors, too few positives for some labels, and unusable rows."""
    if small_blocks:
        monkeypatch.setattr(module, "_BLOCK", 40)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.4) for _ in range(12)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], rng.randrange(4)) for i in range(500)]
    rows += [(i, centres[0], i % 3) for i in range(500, 700)] + [(700, centres[1], 8), (710, centres[1], 9), (711, centres[1], 9)]
    rows += [(800, None, 1), (810, centres[0], None), (820, [float("nan")] * 12, 1), (830, [None] * 12, 1), (840, [float("inf")] * 12, 1)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 10)
    assert found


def test_shorter_huge_and_empty_vectors(spark):
    rows = [(0, [1.0, 2.0], 1), (1, [3.0], 1), (2, [1.0, 0.5, 9.0], 2), (3, [], 2), (4, [0.0, 1.2], 2)]
    for factor in (1.0, 1e6):
        scaled = [(i, [factor * x for x in v], label) for i, v, label in rows]
        found = hard_negatives(spark.createDataFrame(scaled, SCHEMA), F.col("vec_id") == 0).collect()
        assert sorted(map(tuple, found)) == [r for r in brute_force(scaled, 10) if r[0] == 0]
        assert len(found) == 2


def test_nothing_to_mine(spark):
    table = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 1)], SCHEMA)
    assert hard_negatives(table, F.col("vec_id") == 0).count() == 0
    assert hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("bound", [1, 100, 4000, 10**6, 10**9])
def test_packed_products_are_exact(bound):
    rng = np.random.default_rng(bound)
    for rows in (1, 2, 7, 64):
        a, b = rng.integers(-bound, bound + 1, (5, 9)), rng.integers(-bound, bound + 1, (rows, 9))
        a[0], b[0] = bound, -bound
        packing = Packing(9, bound)
        wanted = a.astype(object) @ b.astype(object).T
        found = packing.scores(a.astype(packing.dtype), packing.pack(b.astype(packing.dtype)), rows)
        assert (found == np.clip(wanted, -(2**63) + 1, 2**63 - 1)).all()
