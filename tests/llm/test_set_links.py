"""Links within groups of sets, held against a plain comparison of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from rillet.llm import set_links


def made_up_sets(rng, families, members):
    """Families of sets, each with a few elements of its own besides those of its family; all
    hold the same two elements."""
    sets = []
    for family in range(families):
        base = np.arange(40) + 1000 * family + 10
        for _ in range(members):
            changed = rng.choice(40, rng.integers(0, 7), replace=False)
            own = base.copy()
            own[changed] = rng.integers(1 << 20, 1 << 30, len(changed))
            sets.append(np.unique([1, 2, *own]).astype(np.uint32))
    return sets


def table_of(sets, grp, block, copies, ids):
    right = np.full(len(sets), block.max())
    columns = {"grp": grp, "left": np.zeros(len(sets), np.int64), "right": right, "block": block, "id": ids, "copies": copies}
    return pa.table({**columns, "elements": pa.array([x.tobytes() for x in sets], pa.binary())})


def plain_links(sets, grp, block, copies, ids):
    def linked(a, b):
        common = len(np.intersect1d(sets[a], sets[b]))
        apart = block.max() == 0 or block[a] != block[b]
        return a != b and grp[a] == grp[b] and apart and common >= 0.8 * (len(sets[a]) + len(sets[b]) - common)

    near = [[b for b in range(len(sets)) if linked(a, b)] for a in range(len(sets))]
    low = list(ids)
    for _ in sets:
        low = [min([low[a], *(low[b] for b in near[a])]) for a in range(len(sets))]
    return {ids[a]: (sum(copies[b] for b in near[a]), low[a]) for a in range(len(sets))}


def result_of(batch):
    return {i: (n, low) for i, n, low in zip(*(batch[c].to_pylist() for c in ("id", "links", "low")), strict=True)}


@pytest.mark.parametrize("blocks", [1, 2])
def test_only_sets_that_may_be_linked_are_compared(monkeypatch, blocks):
    rng = np.random.default_rng(3)
    sets = made_up_sets(rng, 8, 15)
    grp, block = np.zeros(120, np.int64), rng.integers(0, blocks, 120)
    columns = grp, block, rng.integers(1, 5, 120), rng.permutation(120)
    compared, common = [], set_links._common
    monkeypatch.setattr(set_links, "_common", lambda held, a, b: (compared.append(len(a) * len(b)), common(held, a, b))[1])
    assert result_of(set_links._links(table_of(sets, *columns), 0.8)) == plain_links(sets, *columns)
    assert 0 < sum(compared) <= 8 * 15 * 15


def test_small_groups_are_compared_together():
    rng = np.random.default_rng(4)
    sets = made_up_sets(rng, 30, 4)
    columns = np.sort(rng.integers(0, 40, 120)), np.zeros(120, np.int64), rng.integers(1, 5, 120), rng.permutation(120)
    keep = np.flatnonzero(np.bincount(columns[0])[columns[0]] <= set_links.FEW)
    sets, columns = [sets[k] for k in keep], [c[keep] for c in columns]
    found = set_links._links_of_few(table_of(sets, *columns), 0.8)
    assert result_of(found) == plain_links(sets, *columns)
    assert any(links for links, _ in result_of(found).values())
    alone = set_links._links_of_few(table_of(sets[:1], *(c[:1] for c in columns)), 0.8)
    assert alone["links"].to_pylist() == [0]
