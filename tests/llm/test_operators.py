"""Corpus operators against brute force, on small tables made up for the tests."""

import ipaddress
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from memtier.llm import (
    components,
    decontamination,
    language,
    mixing,
    nearest,
    packing,
    ppm,
    secret_scan,
    simhash,
    surrogates,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string"
WORDS = "river stone cloud maple amber violet harbor lantern meadow copper silent winter garden bridge falcon ember".split()


def sentence(seed, length=40):
    return " ".join(random.Random(seed).choices(WORDS, k=length))


def table(spark, texts, langs=None, sources=None):
    """Documents with two further columns whose names the operators use themselves."""
    rows = [(i, t, langs and langs[i], sources and sources[i], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "   ", "a", "a", "É", "word " * 30_000, "\x00\t!!", sentence(1), sentence(1)]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD, ["en", None] * 5, ["s", None] * 5)


def test_every_operator_keeps_odd_rows_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(8, 1), (3, 0), (None, 1), (4, None)], "doc_id long, toxic int")
    learns = F.col("doc_id") >= 0
    runs = [
        packing.shard_by_bytes,
        mixing.mix_sources,
        secret_scan.scan_secrets,
        simhash.near_duplicates,
        lambda d: surrogates.pseudonymize(d, "k"),
        lambda d: language.identify_languages(d, learns),
        lambda d: toxicity.score_toxicity(d, labels, learns),
        lambda d: ppm.score_texts(d, learns),
    ]
    for run in runs:
        assert sorted(r.doc_id for r in run(odd).collect()) == list(range(len(ODD)))
        assert run(odd.where("false")).count() == 0


def test_best_fit_takes_the_tightest_bin():
    for seed in range(20):
        chance = random.Random(seed)
        sizes = sorted((chance.randint(1, 60) for _ in range(80)), reverse=True)
        rooms, expected = [], []
        for size in sizes:
            fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
            place = min(fits)[1] if fits else len(rooms)
            if not fits:
                rooms.append(100)
            rooms[place] -= size
            expected.append(place)
        assert packing.best_fit_decreasing(sizes, 100) == expected


def test_shards_are_even_and_gapless_and_keep_copies_together(spark):
    texts = [sentence(i, 1 + i % 50) for i in range(600)] + [sentence(7, 60)] * 50
    rows = packing.shard_by_bytes(table(spark, texts), shards=5).collect()
    sizes, slots, places = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(texts[r.doc_id].encode()) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        sizes[r.shard] += r.size
        slots[r.shard, r.slot] += 1
        assert places.setdefault(texts[r.doc_id], r.shard) == r.shard
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert set(slots) == {(s, i) for s, n in Counter(r.shard for r in rows).items() for i in range(n)}


def test_mix_fills_targets_up_to_the_cap(spark):
    sources = (["a"] * 60 + ["b"] * 100 + [None] * 100 + ["c"] * 10)[:270]
    texts = [sentence(i, 1 + i % 37) for i in range(270)]
    rows = mixing.mix_sources(table(spark, texts, sources=sources)).collect()
    size = Counter()
    for s, t in zip(sources, texts, strict=True):
        size[s] += len(t.split())
    order = ["a", "b", "c", None]
    weight, total, capped = dict(zip(order, (5, 2, 1, 5), strict=True)), 1.5 * sum(size.values()), {}
    while True:  # hand the excess on, by weight, until none is above its cap
        left = total - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[x] for x in order if x not in capped) for s in order if s not in capped}
        over = {s: 2.0 * size[s] for s, x in share.items() if x > 2 * size[s]}
        if not over:
            break
        capped |= over
    taken = Counter()
    for r in rows:
        assert r.target == pytest.approx((capped | share)[sources[r.doc_id]]) and 0 <= r.taken <= 2 * r.size
        taken[sources[r.doc_id]] += r.taken
    assert all(abs(taken[s] - (capped | share)[s]) <= 1 for s in order)


def test_secrets_match_plain_search(spark):
    body = "a1B2" * 7 + "xy"
    value, digits = zlib.crc32(body.encode()), ""
    while value:
        value, rest = divmod(value, 62)
        digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"[rest] + digits
    checked = f"ghp_{body}{digits.zfill(6)}"
    texts = [  # credentials made up for the test
        "password=token: abcdefghijklmnop", "İ PASSWORD = 'abcdefghijkl' api_key:0123456789abcdef0", "AKIA" + "Z9" * 8,
        f"{checked} {checked[:-1]}!", "secret=short token=" + "f" * 40, "paſſword=abcdefghijklmn",
    ]
    assign = re.compile(secret_scan._ASSIGN.pattern, re.ASCII | re.IGNORECASE)
    for r in secret_scan.scan_secrets(table(spark, texts)).collect():
        text = texts[r.doc_id]
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert r.base_spans == ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))
        assert ("github:0:40" in r.spans) == (r.doc_id == 3) and r.spans.count("github") == (r.doc_id == 3)


def test_fingerprints_and_groups_match_all_pairs(spark):
    texts = [sentence(i % 25, 60) + f" tail{i % 3}" for i in range(100)] + ["Two words", "two  WORDS", "", None]

    def plain(text):
        words = (text or "").lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(g for g, q in zip(group, prints, strict=True) if (p ^ q).bit_count() <= 2) for p in prints]
    rows = simhash.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))
    }
    kept = simhash.keep_one_per_group(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == table(spark, []).columns


def test_tree_and_sharded_links_lose_no_neighbour():
    chance = random.Random(3)
    values = {chance.getrandbits(64) for _ in range(35)}
    values = sorted(values | {v ^ (1 << chance.randrange(64)) ^ (1 << chance.randrange(64)) for v in values})
    tree = simhash.DistanceTree()
    for v in values:
        tree.add(v)
    for v in values:
        assert sorted(tree.within(v, 2)) == sorted(x for x in values if (x ^ v).bit_count() <= 2)
    keys = [k.tolist() for k in simhash.shard_keys(np.array(values, np.uint64), 2)]
    for i, a in enumerate(values):
        for j, b in enumerate(values):
            if (a ^ b).bit_count() <= 2:
                assert any(k[i] == k[j] for k in keys)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_contained_items_match_all_pairs(spark):
    items = [sentence(1000 + i, 6 + 5 * i) for i in range(12)] + ["", None, "two words"]
    chance = random.Random(5)
    texts = []
    for i in range(60):
        words = (items[i % 12]).split()
        for _ in range(i % 4):
            words[chance.randrange(len(words))] = "changed"
        texts.append(sentence(i, 300) + " " + " ".join(words).upper() + ". " + sentence(-i, 200))
    texts += ["Two words!", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    sets = [decontamination.shingle_set(t, 5) for t in items]
    expected = {
        (d, i) for d, t in enumerate(texts) for i, s in enumerate(sets) if s and len(s & decontamination.shingle_set(t, 5)) >= 0.8 * len(s)
    }
    for size in (32 << 20, 1000):
        found = decontamination.contained_items(table(spark, texts), benchmark, block_bytes=size)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    clean = decontamination.without_benchmark(table(spark, texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert decontamination.contained_items(table(spark, texts), benchmark.where("false")).count() == 0
    nameless = benchmark.selectExpr("cast(null as long) as item_id", "text")
    assert {r.doc_id for r in decontamination.contained_items(table(spark, texts), nameless).collect()} == {d for d, _ in expected}
    assert decontamination.without_benchmark(table(spark, texts), nameless).count() == clean.count()


def test_neighbours_do_not_depend_on_the_order_of_rows(spark):
    chance = np.random.default_rng(6)
    rows = [(i, chance.normal(size=16).tolist()) for i in range(3000)]
    results = []
    for order in (rows, rows[::-1]):
        vectors = spark.createDataFrame(order, "vec_id long, embedding array<double>").repartition(len(results) + 2)
        found = nearest.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=5, lines=8, block_rows=1000)
        results.append(sorted(map(tuple, found.collect())))
    assert len(results[0]) == 300 and results[0] == results[1]
    assert nearest.nearest_neighbours(vectors.where("false"), F.col("vec_id") % 50 == 0).count() == 0


def test_short_items_are_found_inside_long_texts(spark):
    items = ["capital of burkina faso", "river", "Stone cloud!", "maple amber violet", "nowhere", "river"]
    texts = [sentence(i, 400) for i in range(40)] + ["The capital, of BURKINA Faso is", "capital of burkina", "river", None]
    plain = lambda text: f" {' '.join(re.sub('[^a-z ]', ' ', (text or '').lower()).split())} "
    expected = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if plain(item) in plain(t)}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contained_items(table(spark, texts), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted(expected)
    # of the unrelated texts, the filter drops only those that hold three words of an item in a row
    kept = {r.doc_id for r in decontamination.without_benchmark(table(spark, texts), benchmark).collect()}
    assert kept == set(range(44)) - {42} - {d for d, i in expected if i in (0, 3)}


def test_byte_model_is_a_distribution_and_learns(spark):
    texts = [sentence(i) for i in range(80)]
    gathered = ppm._Gathered(3)
    for t in texts:
        gathered.add(t.encode(), True)
    (_, _, _), (_, grams, counts), *_ = gathered.rows()
    levels = {}
    for k in range(1, 5):
        keys, where = np.unique(grams & ((1 << 8 * k) - 1), return_inverse=True)
        levels[k] = (keys, np.bincount(where, counts).astype(np.int64))
    trie = ppm.ContextTrie(levels, 3)
    for context in (b"riv", b"zzz", b"\xff\xffs", b"qri"):
        start = int.from_bytes(context, "big") << 8
        total = (10 ** trie.log10_probability(np.arange(start, start + 256))).sum()
        assert 0.9 < total <= 1 + 1e-9  # the 257th symbol never occurs
    rows = ppm.score_texts(table(spark, [*texts, None]), F.col("doc_id") % 5 != 0).collect()
    known = Counter(w for i, t in enumerate(texts) if i % 5 for w in [*t.split(), ""])
    n, v = sum(known.values()), len(known)
    for r in rows:
        words = [*(texts[r.doc_id].split() if r.doc_id < 80 else []), ""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in known for w in words), n)
        assert r.base_score == pytest.approx(sum(log10((known[w] + 1) / (n + v + 1)) for w in words))
    held_out = [r for r in rows if r.doc_id % 5 == 0 and r.doc_id < 80]
    assert sum(r.score for r in held_out) / sum(len(texts[r.doc_id]) for r in held_out) > -1 * log10(2)


def test_neighbours_reach_the_recall(spark):
    chance = np.random.default_rng(1)
    vectors = [v.tolist() for v in chance.standard_normal((900, 16))] + [[1.0] * 16] * 30
    vectors += [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    rows = nearest.nearest_neighbours(frame, F.col("vec_id") % 30 == 0, block_rows=300).collect()
    whole, hits = np.array(vectors[:930]), 0
    for q in range(0, 930, 30):
        distance = np.sqrt(((whole - whole[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(930), distance)) if i != q][:10]
        found = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == q)
        assert [f[0] for f in found] == list(range(1, 11))
        assert all(score == pytest.approx(distance[i]) for _, i, score in found)
        hits += len({f[1] for f in found} & set(best))
    assert hits >= 0.9 * 10 * 31 and {r.query_id for r in rows} == set(range(0, 930, 30))


def test_surrogates_are_distinct_consistent_and_alike(spark):
    texts = [  # personal data made up for the test
        "Write to anna.b@mail.example.com or +1 (212) 555-0147.", "anna.b@mail.example.com pays with 4000123412341234",
        "Mr. Smith met Anna Smith and Ольга Иванова at 10.0.0.7", "nothing here, version 3.1.2 of 2024",
    ]
    new = {r.doc_id: r for r in surrogates.pseudonymize(table(spark, texts), "key").collect()}
    assert new[3].text == texts[3] and [new[i].n_entities for i in range(4)] == [2, 2, 4, 0]
    mail = re.search(r"\S+@\S+\.com", new[0].text)[0]
    assert new[1].text.startswith(mail + " ") and mail != "anna.b@mail.example.com" and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.$", new[0].text)
    title, first = re.match(r"Mr\. (\w+) met (\w+ \w+) and ", new[2].text).groups()
    assert first.split()[1] == title != "Smith" and first.split()[0] in surrogates.GIVEN_NAMES[0]
    assert re.search(r" and [А-Я][а-я]+ [А-Я][а-я]+ at ", new[2].text)
    many = spark.range(10_000).select(F.format_string("(%03d) 555-%04d", F.col("id") % 1000, "id").alias("entity"))
    drawn = surrogates.distinct_surrogates(many, "key")
    assert drawn.select("surrogate").union(many).distinct().count() == 20_000


def test_plain_telephone_numbers_are_replaced(spark):
    texts = ["Call 212-555-0147 or 212.555.0148.", "from 2024-05-01 to 10-20-30"]  # numbers made up for the test
    first, second = (r.text for r in surrogates.pseudonymize(table(spark, texts), "key").orderBy("doc_id").collect())
    assert re.fullmatch(r"Call \d{3}-\d{3}-\d{4} or \d{3}\.\d{3}\.\d{4}\.", first) and "555-0147" not in first and second == texts[1]


def test_names_that_return_alone_and_numbers_that_name_nobody(spark):
    texts = [  # personal data made up for the test
        "Mr. Smith met Mrs. Smith-Jones. Smith left; Smith-Jones and the smith stayed, Smithson too.",
        "at 1700000000000 ms, version 1.2.3.4, 12:30:45, add::bed", "Smith alone",
        "from fe80::1ff:2 or 2001:db8:0:0:1:0:0:1.", "card 4539 1488 0343 6467 or 4539148803436467",
    ]
    found = {r.doc_id: r for r in surrogates.pseudonymize(table(spark, texts), "key").collect()}
    assert [found[i].n_entities for i in range(5)] == [4, 0, 0, 2, 2]
    assert [found[i].text for i in (1, 2)] == texts[1:3]
    one, two = re.match(r"Mr\. (\w+) met Mrs\. ([\w-]+)\.", found[0].text).groups()
    assert found[0].text.endswith(f". {one} left; {two} and the smith stayed, Smithson too.") and "Smith" not in (one, two)
    addresses = re.fullmatch(r"from (\S+) or (\S+)\.", found[3].text).groups()
    assert all(ipaddress.ip_address(a).version == 6 and a not in texts[3] for a in addresses)
    for number in re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}) or (\d{16})", found[4].text).groups():
        digits = [int(d) for d in number.replace(" ", "")]
        assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0 and number not in texts[4]


def test_every_entity_gets_a_surrogate_where_its_shape_has_few(spark):
    names = [f"{c}--" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"] + [f"{c}{v}" for c in "BCDFGHJKLMNPRSTV" for v in "aeiou"]
    names += [f"{c}@{d}.com" for c in "bcdfghjklm" for d in "bcdfghjklm"]  # made up for the test
    drawn = surrogates.distinct_surrogates(spark.createDataFrame([(n,) for n in names], "entity string"), "key").collect()
    assert sorted(r.entity for r in drawn) == sorted(names)
    assert len({r.surrogate for r in drawn} | set(names)) == 2 * len(names)


def test_language_and_toxicity_on_held_out_texts(spark):
    other = "fluss stein wolke ahorn bernstein hafen laterne wiese kupfer stille garten brücke falke glut schnee".split()
    texts, langs, toxic = [], [], []
    for i in range(400):
        words = random.Random(i).choices(WORDS if i % 2 else other, k=12)
        if i % 3 == 0:
            words[5] = random.Random(i).choice(("blockhead", "dunderhead"))
        texts.append(" ".join(words))
        langs.append("en" if i % 2 else "de")
        toxic.append(int(i % 3 == 0))
    texts += ["you blockhaed dunderhea", 'he said "blockhead" once', "12 34 ½ ² Ⅷ"]
    docs = table(spark, texts, langs + ["en"] * 3)
    learns = F.col("doc_id") % 4 != 1
    found = {r.doc_id: r for r in language.identify_languages(docs, learns).collect()}
    assert np.mean([found[i].lang_pred == langs[i] for i in range(1, 400, 4)]) > 0.95 and found[402].lang_pred == "und"
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels, learns).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic[i]) for i in range(1, 400, 4))
    assert scores[401] < min(s for i, s in scores.items() if i < 400 and toxic[i])


def test_languages_without_labels_and_unclear_texts(spark, monkeypatch):
    docs = table(spark, ["river stone", "12 34", None])
    assert {(r.lang_pred, r.score) for r in language.identify_languages(docs, F.lit(True)).collect()} == {("und", 0.0)}
    assert [r.doc_id for r in language.with_language(docs).collect()] == [0]
    unsure = language.ByteLabeller(["de", "en", "fr"])
    unsure._out[:] = 0
    monkeypatch.setattr(language, "train_labeller", lambda *_: unsure)
    assert language.with_language(docs).count() == 0


def test_misspellings_of_short_rare_and_stemmed_terms_are_found(spark):
    abuse = ["scum"] * 200 + ["blockhead", "blockheads", "blockheaded"] * 133 + ["nitwit"] * 5
    texts = [f"{sentence(i, 12)} {word}" for i, word in enumerate(abuse)] + [f"{sentence(-i, 12)} slum" for i in range(800)]
    cases = ["scumm", "blokheads", "blokheadish", "nitwitt", "slum", "stone"]  # misspelt abuse made up for the test
    labels = spark.createDataFrame([(i, int(i < len(abuse))) for i in range(len(texts))], "doc_id long, toxic int")
    docs = table(spark, texts + [f"{sentence(9, 12)} {case}" for case in cases])
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels, F.lit(True)).collect()}
    *found, rare, slum, stone = (scores[len(texts) + i] for i in range(len(cases)))
    assert min(found) >= 0.5 > slum and rare > stone


def test_lexicon_trie_matches_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]

    chance = random.Random(2)
    terms = sorted({"".join(chance.choices("abc", k=chance.randint(1, 6))) for _ in range(60)})
    trie = toxicity.LexiconTrie(terms)
    for _ in range(200):
        word = "".join(chance.choices("abcd", k=chance.randint(0, 7)))
        for edits in (0, 1, 2):
            expected = sorted((distance(word, t), t) for t in terms if distance(word, t) <= edits)
            assert sorted(trie.within(word, edits)) == expected
