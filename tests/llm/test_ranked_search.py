"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

from carteira.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain_ranking(docs, items, k):
    counts = [(doc_id, terms(text)) for doc_id, text, *_ in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item in {i for i, _ in items}:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                   for i, text in items if i == item for t in terms(text) if t in df}
        scores = []
        for doc_id, c in counts:
            size = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * size)) for t, w in weights.items() if t in c)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item, n, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def corpus():
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "Ação", "é"]) if rng.random() < .4 else f"w{int(rng.paretovariate(.6)) % 900}"
    texts = [" ".join(word() for _ in range(rng.randrange(1, 90))) for _ in range(400)]
    texts += [None, "", "...", " ".join(word() for _ in range(30_000)), texts[0], texts[0]]
    docs = [(n, text, 1) for n, text in enumerate(texts)] + [(None, texts[1], 1), (7, texts[7], 1)]
    items = [(n, " ".join(texts[n * 9].split()[:12])) for n in range(12)]
    return docs, items + [items[0], (3, "one more text w1 w2"), (50, None), (51, "unknownword"), (52, "")]


def ranked(spark, docs, items, k=7):
    docs = spark.createDataFrame(docs, "doc_id long, text string, score long")
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, ranked_search.rank_documents(spark, docs, items, k).collect()))


def test_same_ranking_as_scoring_everything(spark):
    docs, items = corpus()
    assert ranked(spark, docs, items) == plain_ranking(docs, items, 7)


def test_small_buckets_and_blocks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKET", 16)
    monkeypatch.setattr(ranked_search, "HEAD", 32)
    monkeypatch.setattr(ranked_search, "HEAVY", 2)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 40)
    docs, items = corpus()
    assert ranked(spark, docs, items) == plain_ranking(docs, items, 7)


def test_empty_tables(spark):
    docs, items = corpus()
    assert ranked(spark, [], items) == ranked(spark, docs, []) == []
