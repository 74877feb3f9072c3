import numpy as np
import pytest

from crossfold.llm import components as module
from crossfold.llm.components import components


@pytest.mark.parametrize("at_once", [1 << 19, 100])
def test_components_match_a_walk_over_all_links(spark, monkeypatch, at_once):
    monkeypatch.setattr(module, "_AT_ONCE", at_once)  # how many tasks join links
    rng = np.random.default_rng(5)
    path = rng.permutation(400)  # a long chain in random order, a hub, loops, and random small groups
    links = [(int(a), int(b)) for a, b in zip(path, path[1:])]
    links += [(1000, i) for i in range(1001, 1500)] + [(7, 7), (1600, 1600), (3, 2), (2, 3)]
    links += [(int(a), int(b)) for a, b in rng.integers(2000, 3000, (450, 2))]

    near: dict[int, set[int]] = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    want: dict[int, int] = {}
    for start in sorted(near):
        todo = [start] if start not in want else []
        while todo:
            at = todo.pop()
            if at not in want:
                want[at] = start
                todo += near[at]

    frame = spark.createDataFrame(links, "a bigint, b bigint").repartition(7)
    got = {r.id: r.component for r in components(frame).collect()}
    assert got == {k: v for k, v in want.items() if k != v}
    assert components(frame.limit(0)).count() == 0


def test_links_that_fit_one_task_need_one_round(spark, monkeypatch):
    tables, stored = [], module.stored
    monkeypatch.setattr(module, "stored", lambda df, name: tables.append(name) or stored(df, name))
    path = [int(x) for x in np.random.default_rng(6).permutation(3000)]
    frame = spark.createDataFrame(list(zip(path, path[1:])), "a bigint, b bigint").repartition(7)
    assert components(frame).where("component = 0").count() == 2999
    assert len(tables) == 2
