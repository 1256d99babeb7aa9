"""Exact search, archives, decontamination and personal data on odd rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from carteira.llm import archive, decontaminate, personal_data
from carteira.llm.top_k import top_k
from carteira.workspace import new_work_dir


def test_top_k_equals_brute_force_with_ties_and_unusable_vectors(spark):
    source = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(source.integers(-3, 4, (300, 7)) / 64)]
    rows += [(None, [1.0] * 7), (400, None), (401, [float("nan")] * 7), (402, [None] * 7), (403, [float("inf")] * 7)]
    got = top_k(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0", k=5)
    vectors = np.floor(1024 * np.array([v for _, v in rows[:300]])).astype(int)
    expected = []
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        best = [i for i in sorted(range(300), key=lambda i: (-scores[i], i)) if i != q][:5]
        expected += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == expected


@pytest.mark.parametrize("rows,expected", [([], []), ([(0, [1.0])], []), ([(0, [1e9]), (1, [1e3])], [(0, 1, 1, 1024 ** 2 * 10 ** 12)])])
def test_top_k_of_few_vectors(spark, rows, expected):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_k(spark, df, "vec_id = 0").collect()] == expected


def test_repeated_query_rows_have_one_full_list(spark):
    vectors = {i: [float(i), 1.0] for i in range(1, 13)}
    rows = [(0, [1.0, 0.0])] * 3 + [(100, [1.0, 0.0]), (100, [-1.0, 0.0])] + list(vectors.items())
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in top_k(spark, df, "vec_id % 100 = 0", k=6).select("query_id", "rank", "vec_id").collect()]
    nearest = [(n + 1, 12 - n) for n in range(6)]
    assert sorted(g[1:] for g in got if g[0] == 0) == nearest
    # Of two vectors under one vec_id, each has a list: one finds the largest, one the smallest.
    farthest = [(1, 0), (2, 0), (3, 0), (4, 1), (5, 2), (6, 3)]
    assert sorted(g[1:] for g in got if g[0] == 100) == sorted(nearest + farthest)


def test_archives_give_back_every_page(spark, monkeypatch):
    monkeypatch.setattr(archive, "FRAME_BYTES", 2000)
    big = "é" * 300
    pages = [(5, "http://a/\r\nx", big), (2, "http://b/ü", big), (9, None, "small"), (3, "u", "small"), (7, "v", None),
             (8, "w", "x" * 5000), (None, "z", big)]
    folder = "file://" + new_work_dir(spark, "archive-test").removeprefix("file://")
    index = archive.write_archive(spark, spark.createDataFrame(pages, "page_id long, url string, html string"),
                                  folder, "2024-01-01T00:00:00Z")
    got = {r.page_id: r for r in archive.read_archive(index, folder).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert got[page_id].payload == (None if page_id == 5 else data)
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {5: 2}
    one = index.where("page_id = 8").first()
    frame = archive.BundleReader(folder, one.bundle).frame(one.frame)
    assert archive.parse_record(frame[one.offset:one.offset + one.length])["payload"] == b"x" * 5000


def test_copies_and_edited_copies_of_items_are_found(spark):
    source = random.Random(2)
    words = lambda n: [f"w{source.randrange(10 ** 6)}" for _ in range(n)]
    item = words(30)
    edited = [w if i % 6 else "changed" for i, w in enumerate(item) if i != 10]
    docs = {1: words(50) + item + words(9), 2: words(5) + edited, 3: words(200), 4: [w.upper() for w in item] * 3}
    rows = [(k, " ".join(v), 0) for k, v in docs.items()] + [(5, None, 0), (6, "", 0), (1, " ".join(docs[1]), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.find_leaks(spark, docs, items).collect()}
    assert set(got) == {1, 2, 4} and got[1].score == got[4].score == 1.0 and 0.4 < got[2].score < 0.9
    assert (got[1].first_word, got[1].last_word) == (50, 79)
    clean = decontaminate.without_leaks(spark, docs, items)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 5, 6]
    assert decontaminate.find_leaks(spark, docs, items.limit(0)).count() == 0


def test_many_equal_edited_copies_are_all_found(spark):
    # Made-up words: one item with every fifth word changed, one quoted to 45 %.
    source = random.Random(5)
    words = lambda n: [f"w{source.randrange(10 ** 6)}" for _ in range(n)]
    edited, quoted = words(30), words(40)
    passages = {7: [w if i % 5 else "changed" for i, w in enumerate(edited)], 8: quoted[:18]}
    rows = [(100 * item + i, " ".join(words(20) + passage + words(20)))
            for item, passage in passages.items() for i in range(6)] + [(1, " ".join(words(90)))]
    items = spark.createDataFrame([(7, " ".join(edited)), (8, " ".join(quoted))], "item_id long, text string")
    found = decontaminate.find_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i // 100) for i, _ in rows[:-1]]


def test_score_bounds_are_never_below_the_alignment(monkeypatch):
    monkeypatch.setattr(decontaminate, "BOUNDED_WORDS", 40)
    source = np.random.default_rng(6)
    items = decontaminate.Items.of([(i, " ".join(map(str, source.integers(0, 12, source.integers(1, 15)))))
                                    for i in range(50)])
    words = decontaminate.word_hashes(" ".join(map(str, source.integers(0, 30, 400)))).astype(np.uint64)
    owner, first = source.integers(0, 50, 600), source.integers(0, 380, 600)
    end = first + source.integers(1, 20, 600)
    bounds = decontaminate.score_bounds(words, items, owner, first, end)
    scores = [s for s, _, _ in decontaminate.align([items.words[i].astype(np.int64) for i in owner],
                                                   [words[a:b].astype(np.int64) for a, b in zip(first, end)])]
    assert (bounds >= scores).all() and (bounds < 0.4).any() and bounds.max() <= 1


def plain_spans(text):
    """The four kinds by their definitions, one search each."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return [(kind, *m.span()) for kind, (p, good) in tests.items() for m in re.finditer(p, text) if good(m)]


def test_exact_spans_follow_their_definitions():
    # Random strings over characters that matter to the patterns.
    source = random.Random(3)
    for _ in range(20_000):
        text = "".join(source.choices("a1@.-_ +(0949.@ é", k=source.randrange(40)))
        assert personal_data.base_spans(text) == plain_spans(text), text
    for hard in ("1" * 200_000, "a" * 200_000 + "@", "+1" + " " * 200_000, "a@" * 50_000, "1." * 100_000, "0" * 9000 + "1.2.3.4"):
        personal_data.base_spans(hard)


def test_secrets_are_added_without_labels(spark):
    # Made-up tokens; long identifiers without any cue are the other class.
    source = random.Random(4)
    secret = lambda: "".join(source.choices("0123456789abcdef", k=40))
    rows = [(i, f'text token = "{secret()}" more') for i in range(40)]
    rows += [(100 + i, f"see section_{i}_of_the_guide here") for i in range(40)] + [(500, None), (501, "")]
    found = personal_data.find_personal_data(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: [s.kind for s in r.spans] for r in found.collect()}
    assert got == {i: ["secret"] if i < 40 else [] for i, _ in rows}
