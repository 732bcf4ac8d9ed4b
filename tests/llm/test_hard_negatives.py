"""Hard negatives against all pairs. The vectors are made up."""

import numpy as np
import pytest

from labflow.llm import hard_negatives as mining

VECTORS = "vec_id long, label int, embedding array<int>, score double, part int"


def brute_force(rows, anchors, positives, negatives):
    ids = np.array(sorted(rows))
    labels, data = np.array([rows[i][0] for i in ids]), np.array([rows[i][1] for i in ids])
    out = set()
    for a in anchors:
        at = int(np.flatnonzero(ids == a)[0])
        scores = data @ data[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at]
        for p in [i for i in order if labels[i] == labels[at]][:positives]:
            fits = [i for i in order if labels[i] != labels[at] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out |= {(a, int(ids[p]), rank, int(ids[i]), float(scores[p]), float(scores[i])) for rank, i in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_equals_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20)) * 20
    rows = {i: (i % 4 if i % 3 else 1, (centres[i % 5 % 4] + rng.normal(size=20) * 15).astype(int).tolist()) for i in range(400)}
    rows |= {i: (i % 2, rows[7][1]) for i in range(400, 460)} | {460: (1, [0] * 20), 461: (2, [-x for x in rows[7][1]])}
    odd = [(500, None, [1] * 20), (501, 1, None), (502, 1, [None] * 20), (503, 1, [1] * 3), (None, 1, [1] * 20), (7, *rows[7])]
    vectors = spark.createDataFrame([(*r, 0.0, 1) for r in [*((i, *r) for i, r in rows.items()), *odd]], VECTORS)
    found = mining.hard_negatives(vectors, vectors.where("vec_id % 10 = 0 OR vec_id IN (7, 461)"), positives=3, negatives=6)
    rows_found = [tuple(r) for r in found.collect()]
    anchors = [i for i in rows if i % 10 == 0 or i in (7, 461)]
    assert len(rows_found) == len(set(rows_found)) and set(rows_found) == brute_force(rows, anchors, 3, 6)


def test_empty_tables(spark):
    vectors = spark.createDataFrame([(1, 1, [1, 2], 0.0, 1), (2, 1, [1, 2], 0.0, 1)], VECTORS)
    assert mining.hard_negatives(vectors.limit(0), vectors).count() == 0
    assert mining.hard_negatives(vectors, vectors.limit(0)).count() == 0
    assert mining.hard_negatives(vectors, vectors).count() == 0
