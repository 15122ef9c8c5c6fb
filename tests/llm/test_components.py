from __future__ import annotations

import random

from fraudlens.llm.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(4)
    names = draw.sample(range(1000), 120)
    chain = list(zip(names[:40], names[1:41], strict=True))
    star = [(names[50], n) for n in names[51:90]]
    links = chain + star + [(names[100], names[101])] * 3 + [(names[110], names[110]), (None, 5), (7, None)]
    draw.shuffle(links)
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "node long, root long")).collect()}
    want = {}
    for group in (names[:41], names[50:90], names[100:102]):
        want |= {n: min(group) for n in group if n != min(group)}
    assert got == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
