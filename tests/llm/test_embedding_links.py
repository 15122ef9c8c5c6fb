from __future__ import annotations

import math

import numpy as np

from fraudlens.llm.embedding_links import embedding_components, tile_links


def vectors(seed: int, n: int, width: int = 16) -> np.ndarray:
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(n // 10, width))
    return (centres[draw.integers(0, len(centres), n)] + draw.normal(size=(n, width)) * 0.27).astype(np.float32)


def test_tile_finds_just_the_pairs_above_the_limit():
    a, b = vectors(1, 300).astype(float), vectors(2, 200).astype(float)
    b[:150] = a[:150] * 3 + 0.2
    cosine = (a @ b.T) / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    found = {(int(i), int(j)) for x, y in tile_links(a, b) for i, j in zip(x, y, strict=True)}
    assert found == {(int(i), int(j)) for i, j in np.argwhere(cosine >= 0.93)}
    assert len(found) > 100


def test_components_match_brute_force(spark):
    data = vectors(3, 400)
    data[50:60] = data[50]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(data)]
    rows += [  # made-up rows that link with nothing
        (900, None, 0), (901, [], 0), (902, [0.0] * 16, 0), (903, [math.nan] * 16, 0), (904, [None] + [1.0] * 15, 0),
        (905, data[0].tolist(), None), (906, data[0].tolist(), 9), (907, [math.inf] * 16, 0), (908, [1.0], 0)]
    got = {r["vec_id"]: r for r in embedding_components(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), tile_rows=37).collect()}
    assert len(got) == len(rows)
    wide = data.astype(float)
    norm = np.linalg.norm(wide, axis=1)
    links = (wide @ wide.T) / np.outer(norm, norm) >= 0.93
    links &= np.equal.outer(np.arange(400) % 2, np.arange(400) % 2) & ~np.eye(400, dtype=bool)
    component = np.arange(400)
    for _ in range(400):
        component = np.minimum(component, np.where(links, component, 400).min(axis=1))
    for i in range(400):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (links[i].sum(), component[i], component[i] == i)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 909))
    assert embedding_components(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
