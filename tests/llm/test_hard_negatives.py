"""Hard negatives on small made-up vectors, against scoring all pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from crossfold.llm import hard_negatives as hn


def _all_pairs(rows, positives, negatives):
    rows = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, v, label, *_ in rows]
    out = set()
    for anchor, own, tip in rows:
        if anchor % 10:
            continue
        scores = sorted((-int(tip @ v), i, label) for i, label, v in rows)
        for s, positive, _ in [x for x in scores if x[2] == own and x[1] != anchor][:positives]:
            inside = [x for x in scores if x[2] != own and 30 * -s <= 100 * -x[0] <= 90 * -s]
            out |= {(anchor, positive, n, i, -s, -t) for n, (t, i, _) in enumerate(inside[:negatives], 1)}
    return out


def _rows():
    """Groups of close vectors, loose ones, ties, and copies under other ids."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8)) / 3
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * (0.02 if i % 3 else 0.3)).tolist(), int(rng.integers(3)), "x", 1) for i in range(400)]
    return rows + [(1000 + i, rows[i][1], i % 3, "x", 1) for i in range(60)]


SCHEMA = "vec_id bigint, embedding array<double>, label int, anchor string, score int"


def test_negatives_equal_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hn, "TREE", 20)
    monkeypatch.setattr(hn, "MOST_ROWS", 100)
    rows = _rows()
    nan = float("nan")
    odd = [(None, [1.0] * 8, 1, "", 0), (2000, None, 1, "", 0), (2010, [1.0] * 8, None, "", 0), (2020, [nan] * 8, 1, "", 0),
           (2030, [None] * 8, 1, "", 0), (2040, [float("inf")] * 8, 1, "", 0), rows[10], rows[10]]
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    got = [tuple(r) for r in hn.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()]
    want = _all_pairs(rows, 3, 4)
    assert len(got) == len(want) > 100 and set(got) == want


def test_no_anchors_and_no_rows_give_no_negatives(spark):
    frame = spark.createDataFrame(_rows()[:50], SCHEMA)
    assert hn.mine_hard_negatives(frame, F.lit(False)).count() == 0
    assert hn.mine_hard_negatives(frame.where("false"), F.lit(True)).count() == 0


def test_a_tree_links_every_point_to_an_earlier_one():
    points = np.random.default_rng(1).normal(size=(90, 4))
    order, parent, edge = hn.spanning_tree(points)
    assert sorted(order) == list(range(90)) and parent[0] == -1 and (parent[1:] < np.arange(1, 90)).all()
    ordered = points[order]
    assert np.allclose(edge[1:], np.linalg.norm(ordered[1:] - ordered[parent[1:]], axis=1))


def test_bounds_leave_out_what_cannot_be_among_the_first():
    scores = np.arange(100.0)
    near = hn.reaching(scores - 2, scores + 2, [(20, 50), (80, 70)], 3)
    assert near[46:49].all() and np.flatnonzero(near).tolist() == list(range(42, 53))
    assert hn.reaching(scores - np.inf, scores + np.inf, [(20, 50)], 3).all()
    assert not hn.reaching(scores, scores, [], 3).any()


def test_vectors_are_read_where_nothing_else_has_loaded_arrow_functions(monkeypatch):
    vectors = pa.array([[1.0], [2.0, 3.0]])
    monkeypatch.delattr(pa, "compute", raising=False)
    assert hn._matrix(vectors).tolist() == [[1.0, 0.0], [2.0, 3.0]]
