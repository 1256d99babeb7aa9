"""The corpus jobs over a folder of tables: their columns, and rows with nulls,
repeats and empty texts."""

import random

import pytest

from carteira.llm import queries
from carteira.workspace import new_work_dir
from tests.llm.test_ranked_search import plain_ranking


@pytest.fixture(scope="module")
def folder(spark):
    """Small tables made up for these tests."""
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("re", "tion", "ment", "ão")]
    texts = [" ".join(rng.choices(words, k=rng.randrange(5, 60))) for _ in range(80)]
    texts += [texts[0], "\t" + texts[0].replace(" ", "  "), None, "", "one", "Mail me: ana.b@example.org or +55 11 91234-5678"]
    docs = [(n, text, rng.choice(["en", "pt", None]), f"s{n % 3}") for n, text in enumerate(texts)]
    out = new_work_dir(spark, "corpus-test")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(
        f"{out}/documents.parquet")
    spark.createDataFrame([(n, texts[n * 7]) for n in range(5)] + [(9, None)], "item_id long, text string").write.parquet(
        f"{out}/benchmark.parquet")
    return out, len(docs)


def test_similar_documents_keep_the_first_of_a_group(spark, folder):
    tables, n_docs = folder
    found = queries.similar_documents(spark, tables)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert len(rows) == n_docs
    assert rows[80][1:] == rows[81][1:] == (0, False) and rows[0][1:] == (0, True)
    assert rows[82] == (0, 82, True) and rows[83] == (0, 83, True) and rows[84] == (1, 84, True)


def test_items_rank_all_documents(spark, folder):
    tables = folder[0]
    found = queries.documents_for_benchmark(spark, tables)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 50)


def test_sources_are_compared_within_their_language(spark, folder):
    found = queries.source_divergence(spark, folder[0])
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    pairs = [r for r in found.collect() if r.part == "pair"]
    assert {r.lang for r in pairs} == {"", "en", "pt"} and len(pairs) == 3 * 3 * 2


def test_personal_data_is_counted_and_digested(spark, folder):
    tables, n_docs = folder
    rows = {r.doc_id: r for r in queries.document_personal_data(spark, tables).collect()}
    last = rows[n_docs - 1]
    assert len(rows) == n_docs and (last.n_email, last.n_phone, last.n_ip, last.n_card) == (1, 1, 0, 0)
    assert rows[82].spans == "" and rows[82].base_sha256.startswith("e3b0c44298fc1c14")
