"""Connected components against a plain search, on graphs made up for the tests."""

import random

from memtier.llm import components


def least_reachable(links):
    least = {node: node for link in links for node in link if link[0] != link[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def test_components_match_a_plain_search(spark):
    chance = random.Random(4)
    mixed = list(range(1000, 1060))
    chance.shuffle(mixed)
    links = [(3, 3), (3, 3)]
    links += [(i, i + 1) for i in range(100, 160)]
    links += list(zip(mixed, mixed[1:]))
    links += [(2099, i) for i in range(2000, 2040)]
    links += [(3000 + chance.randrange(150), 3000 + chance.randrange(150)) for _ in range(90)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == least_reachable(links)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_finished_groups_take_no_further_round(spark, monkeypatch):
    written = []
    stage = components.stage
    monkeypatch.setattr(components, "stage", lambda df, name: written.append(name) or stage(df, name))
    links = spark.createDataFrame([(1, 7), (8, 1), (9, 1), (2, 3)], "a long, b long")
    assert components.connected_components(links).count() == 6
    assert written == ["links", "least"]
