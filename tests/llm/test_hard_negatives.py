"""Hard negatives, against sorting all rows for each anchor."""

import numpy as np
import pytest

from ledgerlens.llm import hard_negatives as module
from ledgerlens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score string"


def expected(rows, k, positives):
    whole = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows}
    out = []
    for anchor in (i for i in whole if i % 10 == 0):
        label, vector = whole[anchor]
        scores = sorted((-int(vector @ v), i) for i, (_, v) in whole.items() if i != anchor)
        for p, i in [(-s, i) for s, i in scores if whole[i][0] == label][:positives]:
            inside = [(-s, j) for s, j in scores if whole[j][0] != label and 30 * p <= -100 * s <= 90 * p]
            out += [(anchor, i, n, j, p, s) for n, (s, j) in enumerate(inside[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("anchors, rows, k", [(1024, 8192, 10), (7, 60, 3)])
def test_equal_to_sorting_all_rows(spark, monkeypatch, anchors, rows, k):
    monkeypatch.setattr(module, "ANCHORS", anchors)
    monkeypatch.setattr(module, "ROWS", rows)
    drawn = np.random.default_rng(13)
    found = [(i, (drawn.integers(-2, 6, 4) / 8).tolist(), int(drawn.integers(0, 3))) for i in range(400)]
    found += [(i, found[10][1], 1) for i in range(400, 450)] + [(450, [0.0] * 4, 0), (460, [-0.5] * 4, 7)]
    odd = [(500, None, 1), (510, [0.5, None, 0.5, 0.5], 1), (520, [float("nan")] * 4, 1), (530, [float("inf")] * 4, 1)]
    odd += [(540, found[0][1], None), (None, found[0][1], 1), (550, [1e30] * 4, 1), (560, [], 1), (570, [1.0], 1)]
    table = spark.createDataFrame([(*r, 1, "x") for r in found + odd], SCHEMA)
    got = hard_negatives(table, "vec_id % 10 = 0", k).collect()
    want = expected(found, k, 5)
    assert len(want) > 400
    assert sorted(map(tuple, got)) == want


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").count() == 0
