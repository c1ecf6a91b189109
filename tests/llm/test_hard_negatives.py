import math

import numpy as np
import pytest

from trailstar.llm import hard_negatives
from trailstar.llm.hard_negatives import by_falling_sum, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank int"


def brute(rows, every=5, count=5, percent=80):
    """The written-out rule over all pairs; repeated rows count once."""
    usable = {}
    for i, label, vector, _ in rows:
        if None in (i, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[i] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    found = []
    for a, (label, vector) in usable.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in usable.items()
                        if i != a)
        for p, i, l in [r for r in scored if r[2] == label][:count]:
            fits = [(n, j) for n, j, k in scored
                    if k != label and 80 * -p <= 100 * -n <= 100 * -p][:count]
            found += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(fits, 1)]
    return sorted(found)


def vectors(n, spread, seed=1, length=12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, length))
    points = centres[rng.integers(0, 6, n)] + spread * rng.normal(size=(n, length))
    points /= np.linalg.norm(points, axis=1)[:, None]
    return [(i, int(rng.integers(0, 4)), p.tolist(), 0) for i, p in enumerate(points)]


@pytest.mark.parametrize("spread", [0.02, 3.0])
def test_equals_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 100)
    rows = vectors(500, spread)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), every=5)
    assert sorted(map(tuple, found.collect())) == brute(rows)


def test_odd_rows_and_ties(spark):
    rows = vectors(60, 0.3)
    same = [1.0, 0.5] + [0.0] * 10
    rows += [(100 + i, i % 3, same, 0) for i in range(40)]           # ties
    rows += [(200, None, same, 0), (201, 1, None, 0), (205, 1, [None] + same[1:], 0),
             (210, 1, [float("nan")] + same[1:], 0), (215, 2, [float("inf")] + same[1:], 0),
             (None, 1, same, 0), (220, 1, [], 0), (225, 2, [3.5], 0), (230, 1, [900.0] * 12, 0)]
    docs = spark.createDataFrame(rows + rows[50:70], SCHEMA)         # repeated rows
    assert sorted(map(tuple, mine_hard_negatives(docs, every=5).collect())) == brute(rows)


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cells_come_by_falling_sum():
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=7), rng.normal(size=5)
    seen = list(by_falling_sum(a, b))
    assert [s for s, _, _ in seen] == sorted((x + y for x in a for y in b), reverse=True)
    assert len({(i, j) for _, i, j in seen}) == 35
    assert all(s == a[i] + b[j] for s, i, j in seen)


def test_far_cells_are_skipped(monkeypatch):
    rows = vectors(4000, 0.02)
    ids, labels = np.arange(4000), np.array([r[1] for r in rows])
    whole = np.floor(256 * np.array([r[2] for r in rows])).astype(np.int32)
    books = tuple(hard_negatives.fit_codebook(part.astype(float), 6) for part in np.hsplit(whole, 2))
    cells = np.column_stack([hard_negatives.nearest(part, book)
                             for part, book in zip(np.hsplit(whole, 2), books)])
    segment = hard_negatives.Segment(ids, labels, whole, cells, books)
    scored = []
    monkeypatch.setattr(segment, "_score", lambda cell, members, *rest: (
        scored.append(len(members) * (cell[1] - cell[0])),
        hard_negatives.Segment._score(segment, cell, members, *rest)))
    limits = np.full((20, 1), 2**62), np.full((20, 1), -2**62)
    segment.search(hard_negatives.Anchors(ids[:20], labels[:20], whole[:20], *limits, 5), True)
    assert sum(scored) < 0.5 * 20 * 4000
