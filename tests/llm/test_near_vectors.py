"""Near duplicates among vectors against a comparison of all pairs."""

import math

import numpy as np
import pytest

from asterion.llm import near_vectors


def plain(rows):
    """Links and smallest reachable id of every vector, from all pairs."""
    usable = [(i, np.array(v, float), label) for i, v, label in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links, group = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    for place, (i, v, label) in enumerate(usable):
        for j, w, other in usable[:place]:
            if label == other and len(v) == len(w) and v @ w / math.sqrt((v @ v) * (w @ w)) >= 0.98:
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if at == high else at for k, at in group.items()}
    return {i: (links[i], group[i]) for i in links}


def made_up_vectors():
    """Made-up vectors: crowds of near copies, chains, exact and scaled copies, and every kind that links with nothing."""
    draw = np.random.default_rng(4)
    rows = []
    for size, spread in ((150, 0.11), (40, 0.14), (7, 0.05), (3, 0.02), (1, 0)):
        for label in (1, 2):
            centre = draw.normal(size=16)
            centre /= np.linalg.norm(centre)
            rows += [((centre + draw.normal(size=16) * spread / 4).astype(np.float32).tolist(), label) for _ in range(size)]
    rows += [(draw.normal(size=16).astype(np.float32).tolist(), int(draw.integers(1, 4))) for _ in range(300)]
    rows += [rows[0]] * 5 + [([2 * x for x in rows[3][0]], 1), (rows[3][0], None), (rows[3][0][:9], 1), (rows[3][0][:9], 1)]
    rows += [(None, 1), ([], 1), ([0.0] * 16, 1), ([0.0] * 16, 1), ([math.nan] * 16, 1), ([math.inf] * 16, 1), ([None, 1.0], 1), ([None, 1.0], 1)]
    order = draw.permutation(len(rows)).tolist()
    return [(i, *rows[at]) for i, at in enumerate(order)]


@pytest.mark.parametrize("sizes", [(4096,), (100, 280)])
def test_links_and_groups(spark, sizes, monkeypatch):
    """The smaller sizes cut the labels into shards, and the first of them cuts a crowd too."""
    monkeypatch.setattr(near_vectors, "SHARDS", sizes)
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    found = {r.vec_id: r for r in near_vectors.near_duplicates(vectors).collect()}
    wanted = plain(rows)
    assert found.keys() == wanted.keys()
    assert all(r.n_links <= wanted[i][0] and r.kept == (r.component_id == i) for i, r in found.items())
    assert all(r.audited_links in (None, wanted[i][0]) for i, r in found.items()) and any(r.audited_links for r in found.values())
    assert sum(r.n_links for r in found.values()) >= (0.95 if len(sizes) > 1 else 1) * sum(n for n, _ in wanted.values())
    assert sum(r.component_id == wanted[i][1] for i, r in found.items()) >= (0.95 if len(sizes) > 1 else 1) * len(rows)


def test_nothing_to_compare(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert not near_vectors.near_duplicates(none).count()
