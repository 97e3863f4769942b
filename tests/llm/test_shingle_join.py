"""Groups of similar documents against all pairs, on texts made up for the tests."""

import random

import pytest

from memtier.llm import shingle_join
from memtier.llm.shingle_join import similar_groups

WORDS = [f"word{i}" for i in range(300)]


def edited(words, chance, edits):
    words = list(words)
    for _ in range(edits):
        words[chance.randrange(len(words))] = chance.choice(WORDS)
    return words


def texts():
    chance = random.Random(3)
    made = [None, "", " \t", "a", "A", "É a", "x " * 20_000, "one two three", "ONE two\x0bthree"]
    passage = chance.choices(WORDS, k=40)
    for length in (7, 9, 12, 20, 45, 120, 400):
        origin = chance.choices(WORDS, k=length)
        made += [" ".join(edited(origin, chance, chance.randint(0, 2 + length // 60))) for _ in range(25)]
        made += [" ".join(passage + chance.choices(WORDS, k=length)) for _ in range(5)]
        made += [" ".join(origin + chance.choices(WORDS, k=extra)) for extra in range(length // 6 + 2)]
    return made


def shingles(text, length):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def all_pairs(sets, percent):
    """The smallest index that each set reaches by links."""
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize(("length", "percent", "block"), [(4, 85, 4096), (5, 80, 10)])
def test_groups_match_all_pairs(spark, monkeypatch, length, percent, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    made = texts()
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(made)], "doc_id long, text string, size int, key string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(table, length, percent).collect()}
    sets = [shingles(t, length) for t in made]
    assert found == {i: (len(sets[i]), g) for i, g in enumerate(all_pairs(sets, percent))}


def test_rows_without_text_or_id(spark):
    rows = [(None, "a b c d e f g"), (4, "a b c d e f g"), (4, "a b c d e f g"), (None, "z"), (5, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in similar_groups(table).collect()]
    assert sorted(found, key=str) == sorted([(None, 3, 4), (4, 3, 4), (4, 3, 4), (None, 1, None), (5, 0, 5)], key=str)
    assert similar_groups(table.where("false")).count() == 0


def test_bit_sketches_never_exceed_the_difference():
    chance = random.Random(8)
    for _ in range(200):
        a, b = ({chance.getrandbits(64) for _ in range(chance.randint(1, 90))} for _ in range(2))
        a |= set(list(b)[: chance.randint(0, len(b))])
        sketches = [shingle_join.parity_bits(shingle_join.np.array(sorted(s), "u8")) for s in (a, b)]
        width = min(map(len, sketches)) // 8
        left, right = (shingle_join._folded(s, width) for s in sketches)
        assert shingle_join.np.bitwise_count(left ^ right).sum() <= len(a ^ b)
