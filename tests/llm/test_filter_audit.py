"""The audit of filter orders against a plain loop over documents and orders, on made-up texts."""

import re
from collections import Counter
from itertools import permutations

from memtier.llm.filter_audit import audit_filters

LONG = " ".join(f"w{i}" for i in range(60))
TEXTS = [
    None, "", "  ", "one two", "one two", LONG, LONG, LONG, LONG.upper(), LONG + " $", "a " * 80, "a " * 80 + "|",
    " ".join("abc" for _ in range(60)), LONG.replace(" ", "\x0b"), "É" * 5 + "A", "x" * 50_000,
]
SOURCES = ["s", None, "", "t"]


def failures(text, earlier):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    return "".join(
        letter
        for letter, fails in {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": text in earlier,
        }.items()
        if fails
    )


def expected(docs, labels):
    rows, shapley = Counter(), Counter()
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    seen = set()
    for doc_id, text, source in docs:
        part, fails = source or "", failures(text or "", seen)
        seen.add(text or "")
        good, toxic = labels.get(doc_id, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            first = min((order.index(f) for f in fails), default=5)
            for step, letter in enumerate(order):
                here = step == first
                values = (
                    step < first, here, letter in fails and step > first, fails == letter, here and good, here and toxic
                )
                for name, value in zip(names, values, strict=True):
                    rows[part, order, step + 1, name] += int(value)
                shapley[part, letter] += here
    keys = sorted({key[:3] for key in rows})
    return [(*key, *(rows[*key, name] for name in names), shapley[key[0], key[1][key[2] - 1]]) for key in keys]


def test_every_order_matches_a_plain_loop(spark):
    docs = [(i, text, SOURCES[i % 4]) for i, text in enumerate(TEXTS)]
    marks = {1: (1, 0), 4: (1, 1), 7: (0, 1), 10: (None, 1)}
    documents = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, part string, mask int")
    labels = spark.createDataFrame([(k, *v) for k, v in marks.items()], "doc_id long, quality int, toxic int")
    found = sorted(tuple(r) for r in audit_filters(documents, labels).collect())
    assert found == expected(docs, {k: (v[0] or 0, v[1]) for k, v in marks.items()})
    assert audit_filters(documents.where("false"), labels).count() == 0
    assert audit_filters(documents, labels.where("false")).count() == len(found)
