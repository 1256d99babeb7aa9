"""The shingle-set join against a comparison of all pairs."""

import random

from carteira.llm import set_join

SCHEMA = "doc_id long, text string, node long, digest string"


def plain_groups(rows, words, percent):
    """(doc_id, set size, smallest id reachable) by comparing all pairs."""
    sets = []
    for _, text, *_ in rows:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    names = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), names[g]) for r, s, g in zip(rows, sets, group)]


def edited(rng, words, edits):
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = rng.choice("abcdefgh") * 3
    return " ".join(words)


def corpus():
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    base, line = prose(120), prose(12)
    texts = [edited(rng, base, rng.randrange(8)) for _ in range(60)]
    texts += [" ".join(prose(40) + line) for _ in range(40)] + [" ".join(base)] * 5
    texts += [None, "", " \t\n", "one two", "ONE  two", "one", " ".join(prose(30_000))]
    rows = [(n * 3, text, 1, "other column") for n, text in enumerate(texts)]
    # A repeated row, a repeated id with another text, and rows without an id.
    return rows + [rows[3], (0, "another text under a known id", 1, None), (None, texts[4], 1, None),
                   (None, "nobody knows this text at all", 1, None)]


def joined(spark, rows, words=3, percent=85):
    found = set_join.near_duplicate_sets(spark, spark.createDataFrame(rows, SCHEMA), words, percent)
    return sorted(map(tuple, found.collect()), key=str)


def test_same_groups_as_all_pairs(spark):
    rows = corpus()
    assert joined(spark, rows) == sorted(plain_groups(rows, 3, 85), key=str)


def test_large_nodes_and_groups_lose_no_link(spark, monkeypatch):
    """Small limits send the same rows through branching, slices and blocks."""
    monkeypatch.setattr(set_join, "NODE", 6)
    monkeypatch.setattr(set_join, "SLICE", 12)
    monkeypatch.setattr(set_join, "CORE", 4)
    rows = corpus()
    assert joined(spark, rows) == sorted(plain_groups(rows, 3, 85), key=str)


def test_sets_are_spread_over_trees_three_times_at_most(spark, monkeypatch):
    """To count the sets of every node, for small nodes, and for large ones."""
    monkeypatch.setattr(set_join, "NODE", 6)
    docs = spark.createDataFrame([(i, f"one two three four {i % 40}") for i in range(40)], "doc_id long, text string")
    sets = set_join.keep(spark, set_join.sketches(docs, 3, 7).withColumn("node", set_join.F.col("doc_id")), "sets")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    sets = sets.select("node", "paths", "sketch")
    sketched = sets.select("node", "sketch").mapInArrow(counted, "node long, sketch binary")
    set_join.candidate_links(spark, sets.drop("sketch").join(sketched, "node"), 7, 40).count()
    assert 0 < read.value <= 3 * 40


def test_empty_table(spark):
    assert joined(spark, []) == []


def test_more_trees_for_more_recall():
    assert set_join.trees_for(0.9, 0.85) < set_join.trees_for(0.99999, 0.85) < set_join.trees_for(0.99999, 0.6)
