"""The corpus pipeline on small folders of odd rows made up for the test."""

import random

import pytest

import corpus_pipeline
from memtier.llm import packing, simhash
from memtier.llm.staging import stage

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string, item string, bits string, `a.b` int"
WORDS = "river stone cloud maple amber violet harbor lantern meadow copper silent winter garden bridge falcon ember".split()


def sentence(seed, length=40):
    return " ".join(random.Random(seed).choices(WORDS, k=length))


ITEM = sentence(100, 12)
CLEAN = [sentence(i) for i in range(12)]
TEXTS = [*CLEAN, CLEAN[0], CLEAN[0].upper(), None, "", " \t", "12 34 !", "word " * 30_000, f"{sentence(50)} {ITEM} {sentence(51)}"]
WORDLESS, COPIES, LEAK = {14, 15, 16, 17}, {12, 13}, 19


@pytest.fixture
def folder(spark, tmp_path):
    def write(texts):
        rows = [(i, t, "en" if i % 3 else None, "s" if i % 2 else None, "x", "y", None, "z", i) for i, t in enumerate(texts)]
        root = str(tmp_path / f"{len(texts)}")
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
        items = [(1, ITEM), (2, None), (3, ""), (1, ITEM)] if texts else []
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
        return root

    return write


def test_each_stage_drops_what_it_names_and_keeps_all_columns(spark, folder):
    root = folder(TEXTS)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = set(range(len(TEXTS)))
    for (name, apply), gone in zip(corpus_pipeline.STAGES[:3], (WORDLESS, COPIES, {LEAK}), strict=True):
        kept = stage(apply(spark, docs, root), "test")
        left -= gone
        assert sorted(r.doc_id for r in kept.collect()) == sorted(left), name
        assert kept.columns == docs.columns
        docs = kept
    mixed = stage(corpus_pipeline.mix(spark, docs, root), "test")
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= left
    sharded = stage(corpus_pipeline.shard(spark, mixed, root), "test")
    packing.write_shards(sharded, f"{root}/shards")
    written = spark.read.parquet(f"{root}/shards")
    assert sorted((r.doc_id, r.text) for r in written.collect()) == sorted((r.doc_id, r.text) for r in mixed.collect())
    assert {"lang", "source", "item", "bits", "a.b"} <= set(written.columns)


def test_copies_lie_scattered_in_a_shard(spark):
    docs = spark.range(50).selectExpr("id as doc_id", "'same text' as text", "id as slot", "explode(sequence(1, 4)) as copy")
    sharded = packing.sharded_documents(docs, shards=3).collect()
    assert len({r.shard for r in sharded}) == 1
    in_order = [r.doc_id for r in sorted(sharded, key=lambda r: r.slot)]
    assert sorted(r.slot for r in sharded) == list(range(200)) and sorted(in_order) == sorted([*range(50)] * 4)
    assert sum(a == b for a, b in zip(in_order, in_order[1:])) < 20
    assert packing.sharded_documents(docs.limit(0)).count() == 0


def test_no_documents_give_no_shards(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "one two three four"), (1, "one two three four"), (None, "five six seven eight"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    more = docs.union(spark.createDataFrame([(1, "nine ten eleven twelve"), (None, "one two three four")], docs.schema))
    kept = {(r.doc_id, r.text) for r in simhash.keep_one_per_group(more).collect()}
    assert kept == {(1, rows[0][1]), (None, rows[2][1]), (2, None), (1, "nine ten eleven twelve")}
    for apply in (corpus_pipeline.mix, corpus_pipeline.shard):
        source = docs.selectExpr("*", "cast(null as string) as source")
        assert apply(spark, source, "").count() >= 3
