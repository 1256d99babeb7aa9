"""Language, toxicity and likelihood models on small made-up corpora."""

import numpy as np

from carteira.llm import language, masked_lm, toxicity

# Made-up syllables stand for two languages and for insults.
NORTH, SOUTH = ["hrod", "skjal", "vindur", "thorn"], ["palora", "ciudo", "amavel", "soleira"]


def texts(words, n, seed):
    source = np.random.default_rng(seed)
    return [" ".join(source.choice(words, 12)) for _ in range(n)]


def test_languages_are_told_apart(spark):
    rows = [(t, "no") for t in texts(NORTH, 40, 1)] + [(t, "so") for t in texts(SOUTH, 40, 2)]
    model = language.train(spark.createDataFrame([*rows, (None, "no"), ("x", None)], "text string, lang string"))
    odd = [None, "", "12 34 !", NORTH[0], " ".join(SOUTH) * 50_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts(NORTH, 5, 3) + texts(SOUTH, 5, 4) + odd)],
                                 "doc_id long, text string, other int")
    got = [(r.lang_pred, r.score) for r in language.identify(docs, model, ["doc_id"]).orderBy("doc_id").collect()]
    assert [g[0] for g in got] == ["no"] * 5 + ["so"] * 5 + ["und"] * 3 + ["no", "so"]
    assert all(0 <= s <= 1 for _, s in got) and all(s > 0.5 for _, s in got[:10])
    assert language.in_known_language(docs, model).columns == docs.columns


def test_foreign_scripts_are_in_no_known_language(spark):
    rows = [(t, "no") for t in texts(NORTH, 40, 1)] + [(t, "so") for t in texts(SOUTH, 40, 2)]
    docs = spark.createDataFrame([(1, NORTH[0] + " " + NORTH[1]), (2, "Привет, как дела"), (3, "καλημέρα κόσμε")],
                                 "doc_id long, text string")
    for known in (rows, rows[:40]):
        model = language.train(spark.createDataFrame(known, "text string, lang string"))
        assert [r.doc_id for r in language.in_known_language(docs, model).collect()] == [1]


def test_without_labels_every_language_is_unknown(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert language.train(empty).predict("some text") == ("und", 0.0)


def test_ngrams_across_blocks_are_counted_once(monkeypatch):
    text = "Straße über Ärger " * 40
    whole = language.ngram_counts(text)
    monkeypatch.setattr(language, "BLOCK", 64)
    assert (language.ngram_counts(text) == whole).all()


def test_toxic_words_decide_the_score(spark):
    clean = texts(NORTH + SOUTH, 300, 5)
    docs = [(i, t + (" Vilkar!" if i % 3 == 0 else ""), None) for i, t in enumerate(clean)]
    frame = spark.createDataFrame([*docs, (900, None, None), (901, "", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 240)] + [(5000, 1), (3, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train(frame, labels)
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(frame, model, ["doc_id"]).collect()}
    assert all(got[i] == (i % 3 == 0) for i in range(240, 300)) and got[900] == got[901] == 0
    assert toxicity.train(frame, labels.where("toxic = 0")).scorer()("anything") < 0.01


def test_likelihoods_prefer_the_order_of_the_corpus(spark):
    ordered = " ".join(["ein", "haus", "am", "see"] * 30)
    docs = spark.createDataFrame([(1, ordered), (2, ordered), (3, None), (4, "")], "doc_id long, text string")
    model = masked_lm.train(docs)
    rows = {r.doc_id: r for r in masked_lm.score(docs, model).collect()}
    assert rows[1].per_word == rows[2].per_word
    assert (rows[3].words, rows[3].log_likelihood, rows[3].per_word) == (0, 0.0, None) and rows[4].words == 0
    assert model.log_likelihood("ein haus am see ein haus")[1] > model.log_likelihood("see ein am haus haus ein")[1]


def test_every_word_is_a_token_or_spelled_apart(spark):
    frequent = " ".join(["haus am see"] * 4000)
    # One word each, a long one, and one that only a space tells from its neighbours.
    rare = ["seehaus", "see" * 5_000, "häuser", "am1"]
    docs = spark.createDataFrame([(frequent,), (" ".join(rare),), (None,)], "text string")
    counted = masked_lm.count_words(docs)
    assert {bytes(r.word).decode(): r.n for r in counted.collect()} == {
        "haus": 4000, "am": 4000, "see": 4000} | dict.fromkeys(rare, 1)
    known, counts = masked_lm.vocabulary(counted)
    assert {b"haus", b"am", b"see"} <= set(known) and not {r.encode() for r in rare} & set(known)
    names = {number: word.removeprefix(b" ") for word, number in known.items()}
    _, found = masked_lm.tokens(" ".join(rare), known)
    spelled = b"".join(names.get(t) or bytes([t]) for t in found)
    assert spelled.decode().split() == rare and len(counts) == masked_lm.EDGE + 1 + len(known)


def test_every_position_is_an_example_once(spark):
    rows = [(t,) for t in texts(NORTH + SOUTH, 60, 8)] + [("one",), ("one two",), (" ".join(SOUTH) * 900,), (None,), ("",)]
    docs = spark.createDataFrame(rows, "text string")
    known, _ = masked_lm.vocabulary(masked_lm.count_words(docs))
    examples = masked_lm._examples(docs, spark.sparkContext.broadcast(known)).collect()
    got = [masked_lm.part_windows(np.frombuffer(r.parts, dtype=np.int32)) for r in examples]
    assert [len(g) for g in got] == [r.n for r in examples]
    found = [masked_lm.tokens(text, known)[1] for text, in rows]
    expected = [masked_lm.windows(f, np.arange(len(f))) for f in found]
    assert sorted(map(tuple, np.concatenate(got).tolist())) == sorted(map(tuple, np.concatenate(expected).tolist()))
    assert {r.round for r in examples} == set(range(masked_lm.ROUNDS))


def test_probabilities_equal_a_plain_walk_and_add_up():
    random = np.random.default_rng(0)
    network = masked_lm.Network.of(random.integers(1, 500, 40).astype(float))
    examples = random.integers(0, 40, (3000, 5)).astype(np.int32)
    masked_lm.train_copy(network, examples)
    size, around = 40, examples[:1, :4]
    vectors, layer = network.weights[:size], network.weights[2 * size - 1:]
    hidden = np.tanh(np.concatenate([vectors[t] for t in around[0]]) @ layer)
    hidden[0] = 1
    plain = []
    for token in range(size):
        way = range(network.tree.start[token], network.tree.start[token] + network.tree.length[token])
        turns = [network.tree.turn[i] * (network.weights[size + network.tree.node[i]] @ hidden) for i in way]
        plain.append(np.prod([1 / (1 + np.exp(-t)) for t in turns]))
    got = np.exp(network.log_probabilities(np.repeat(around, size, axis=0), np.arange(size)))
    assert np.allclose(got, plain, atol=1e-5) and abs(got.sum() - 1) < 1e-4


def test_likelihoods_of_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = masked_lm.train(empty)
    assert masked_lm.score(empty, model).count() == 0 and model.log_likelihood("a word")[1] < 0
    long = " ".join(texts(NORTH, 1, 7) * 10_000)
    docs = spark.createDataFrame([(1, long, "x", 0.5), (1, long, "x", 0.5), (None, "!", None, None)],
                                 "doc_id long, text string, word string, per_word double")
    rows = masked_lm.score(docs, masked_lm.train(docs)).collect()
    assert rows[0] == rows[1] and rows[0].words == 120_000 and rows[2].per_word is None
