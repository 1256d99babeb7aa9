"""Budgets, epochs and shards on small trees and odd rows."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carteira.llm import sharding
from carteira.llm.mixing import leaf_budgets, mix
from carteira.llm.sharding import hilbert_index, hilbert_shards


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10, 1), ("a", "y", 1000, 1), ("b", "x", 1000, 1), ("b", None, 1000, 1), ("c", "x", 1000, 1)],
        "top string, low string, tokens long, documents long")
    budgets = leaf_budgets(leaves, ["top", "low"], 600, {("b", None): 3.0, ("c",): 0.0}, 1)
    got = {(r.top, r.low): round(r.budget, 6) for r in budgets.collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 290, ("b", "x"): 75, ("b", None): 225, ("c", "x"): 0}


def test_a_small_tree_gives_all_it_has(spark):
    leaves = spark.createDataFrame([("a", 10, 1), ("b", 30, 1)], "top string, tokens long, documents long")
    got = {r.top: r.budget for r in leaf_budgets(leaves, ["top"], 1000, {}, 2).collect()}
    assert got == {"a": 20, "b": 60}


def test_mixing_takes_whole_epochs_then_a_prefix(spark):
    rows = [(i, "ten words make this text as long as it is", "s" if i < 20 else "t", 5) for i in range(220)]
    docs = spark.createDataFrame([*rows, (900, None, None, 5), (901, "", None, 5)],
                                 "doc_id long, text string, source string, epoch int")
    chosen = mix(spark, docs, {"source": F.col("source")}, share=0.3, max_epochs=3).collect()
    taken = Counter((r.source, r.epoch) for r in chosen if r.source)
    # 660 tokens: half for each source; 20 documents of s give 200 an epoch.
    assert taken == {("s", 0): 20, ("s", 1): 13, ("t", 0): 33}
    assert len({(r.doc_id, r.epoch) for r in chosen}) == len(chosen)
    again = mix(spark, docs.repartition(7), {"source": F.col("source")}, share=0.3, max_epochs=3).collect()
    assert sorted((r.doc_id, r.epoch) for r in again) == sorted((r.doc_id, r.epoch) for r in chosen)
    assert mix(spark, docs.limit(0), {"source": F.col("source")}, share=0.5).count() == 0


def test_the_curve_visits_each_cell_once_and_moves_one_step(spark):
    cells = spark.range(512).select(*[F.expr(f"int(shiftright(id, {3 * i}) & 7)").alias(c) for i, c in enumerate("xyz")])
    path = sorted(map(tuple, cells.select(hilbert_index([F.col(c) for c in "xyz"], 3), "*").collect()))
    assert [p[0] for p in path] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p[1:], q[1:])) == 1 for p, q in zip(path, path[1:]))


def test_text_with_a_common_beginning_is_told_apart(spark):
    docs = spark.createDataFrame([(i, f"https://site{i % 8}.example/") for i in range(800)], "doc_id long, source string")
    got = hilbert_shards(docs, ["source"], shards=8).select("shard", "source").distinct().collect()
    assert sorted(map(tuple, got)) == [(i, f"https://site{i}.example/") for i in range(8)]


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 10}", i * 7 % 100, "old") for i in range(1000)]
    docs = spark.createDataFrame([*rows, (None, None, None, "old"), (5, "hot", 35, "old")],
                                 "doc_id long, source string, size int, shard string")
    got = hilbert_shards(docs, ["source", "size"], shards=7).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(7)) and {len(s) for s in slots.values()} == {143, 144}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(hilbert_shards(docs.limit(3), ["size"], shards=7).columns) == ["doc_id", "shard", "size", "slot", "source"]
    assert hilbert_shards(docs.limit(0), ["source", "size"]).count() == 0


def test_files_hold_one_shard_and_few_match_a_filter(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "FILE_ROWS", 150)
    docs = spark.range(3200).selectExpr("id AS doc_id", "concat('s', 10 + id % 16) AS source", "id * 37 % 1000 AS size")
    hilbert_shards(docs, ["source", "size"], shards=16).write.parquet(str(tmp_path / "shards"))
    files = [pq.read_table(f, partitioning=None).to_pydict() for f in (tmp_path / "shards").glob("*.parquet")]
    files = [f for f in files if f["shard"]]
    assert len(files) == 32 and all(len(set(f["shard"])) == 1 and f["slot"] == sorted(f["slot"]) for f in files)
    # By its minimum and maximum, as a reader decides which files to open.
    opened = [sum(min(f["source"]) <= source <= max(f["source"]) for f in files) for source in set(files[0]["source"])]
    assert max(opened) <= 10
