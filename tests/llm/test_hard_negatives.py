"""Hard negatives against all scores computed one by one."""

from __future__ import annotations

import math

import numpy as np
import pytest

from casewise.llm import hard_negatives as mining
from casewise.llm.hard_negatives import hard_negatives

VECTORS = "vec_id long, label int, embedding array<float>, anchor boolean, score string"


def plain(rows, positives=5, negatives=5, low=80, high=100) -> set:
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v], a) for i, label, v, a, _ in rows
              if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) for x in v)]
    usable = [r for r in usable if len(r[2]) == max(len(u[2]) for u in usable)]
    found = set()
    for anchor in filter(lambda r: r[3], usable):
        scored = sorted((-sum(x * y for x, y in zip(anchor[2], r[2])), r[0], r[1] == anchor[1]) for r in usable if r[0] != anchor[0])
        for cost, positive, _ in [s for s in scored if s[2]][:positives]:
            below = [s for s in scored if not s[2] and -low * cost <= -100 * s[0] <= -high * cost][:negatives]
            found |= {(anchor[0], positive, place, s[1], -cost, -s[0]) for place, s in enumerate(below, 1)}
    return found


def vectors(count: int, size: int, spread: float, seed: int, scale: float = 1.0) -> list[tuple]:
    """Vectors around four centres, a third of them copies of one, with rows that take no part."""
    dice = np.random.default_rng(seed)
    centres = dice.normal(size=(4, size))
    rows = centres[dice.integers(0, 4, count)] + spread * dice.normal(size=(count, size))
    rows[::3] = rows[0]
    rows = np.float32(scale * rows / np.linalg.norm(rows, axis=1, keepdims=True)).tolist()
    made = [(i, int(dice.integers(0, 3)), v, i % 20 == 0, "clash") for i, v in enumerate(rows)]
    return made + [(9001, 1, None, True, None), (9002, None, rows[1], True, None), (9003, 1, [float("nan")] * size, True, None),
                   (9004, 1, [None] + rows[1][1:], True, None), (9005, 1, [], True, None), (None, 1, rows[1], True, None),
                   (9006, 2, rows[1][1:], True, None), (9007, 1, [0.0] * size, None, None), (9008, 1, [float("inf")] * size, False, None)]


@pytest.mark.parametrize("spread, scale", [(0.05, 1.0), (1.0, 1.0), (0.3, 400.0), (0.3, 300_000.0)])
def test_result_equals_all_scores(spark, monkeypatch, spread, scale):
    monkeypatch.setattr(mining, "CELL_ROWS", 60)
    monkeypatch.setattr(mining, "SLICE_ROWS", 8)
    rows = vectors(300, 6, spread, 4, scale)
    found = [tuple(r) for r in hard_negatives(spark.createDataFrame(rows, VECTORS)).collect()]
    assert set(found) == plain(rows) and len(found) == len(set(found)) > 50


def test_slices_are_left_out_without_loss(monkeypatch):
    monkeypatch.setattr(mining, "SLICE_ROWS", 16)
    dice = np.random.default_rng(2)
    centres = np.eye(8)[dice.integers(0, 4, 400)]
    whole = np.floor(256 * (centres + 0.05 * dice.normal(size=(400, 8))))
    norms = np.linalg.norm(whole, axis=1)
    angles = np.arccos(np.clip(whole @ np.eye(8)[:, :4] / norms[:, None], -1, 1))
    rows = mining._Rows.__new__(mining._Rows)
    rows.ids, rows.labels, rows.norms, rows.angles = np.arange(400), centres.argmax(1), norms, angles
    rows.vectors, rows.positives = whole.astype(np.int32), [None] * 400
    cell = mining.Cell(rows)
    low, high = cell.bounds(angles, norms)
    for number, part in enumerate(cell.slices):
        exact = whole @ cell.vectors[part].T
        assert (low[:, number] <= exact.min(1)).all() and (exact.max(1) <= high[:, number]).all()
    assert (high < 40_000).mean() > 0.5
    exact = (whole @ whole.T).astype(int)
    best = {i: sorted((-exact[i, j], j) for j in range(400) if j != i and rows.labels[i] == rows.labels[j])[:5] for i in range(400)}
    (anchors, ids, scores), = mining.nearest_of_label(cell, rows, slice(0, 400), 5)
    assert {i: [(-s, j) for a, j, s in zip(anchors, ids, scores) if a == i] for i in range(400)} == best
    rows.positives = [[{"id": j, "score": -cost} for cost, j in best[i]] for i in range(400)]
    below = {(a, p, j) for found in mining.just_below(cell, rows, slice(0, 400), 3, (1, 60)) for a, p, j, _ in zip(*found)}
    assert below == {(i, p, j) for i in range(400) for cost, p in best[i] for _, j in sorted(
        (-exact[i, j], j) for j in range(400) if rows.labels[i] != rows.labels[j] and -cost <= 100 * exact[i, j] <= -60 * cost)[:3]}


def test_repeated_rows_count_once_and_no_rows_give_none(spark):
    rows = vectors(60, 4, 0.3, 5)
    once, twice = (set(map(tuple, hard_negatives(spark.createDataFrame(r, VECTORS)).collect())) for r in (rows, rows + rows))
    assert once == twice == plain(rows)
    empty = hard_negatives(spark.createDataFrame([], VECTORS))
    assert empty.count() == 0 and empty.columns[0] == "anchor_id"
    assert hard_negatives(spark.createDataFrame([r[:3] + (False, None) for r in rows], VECTORS)).count() == 0
