"""Every stage of the corpus pipeline on a small made-up corpus with odd rows."""

import random

import pytest

import corpus_pipeline
from carteira.workspace import new_work_dir

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars int, "
           "score string, lang_pred int, component_id string, item_id long")
ITEM = "the seventh lantern keeper counted forty copper bells before every storm reached the northern pier"


@pytest.fixture(scope="module")
def corpus(spark):
    source = random.Random(8)
    words = {"en": ["river", "stone", "walks", "under", "bright", "think", "with", "shore", "wheat", "thought"],
             "pt": ["coração", "manhã", "não", "estação", "lição", "então", "mãe", "irmã", "pão", "amanhã"]}

    def text(lang, n):
        return " ".join(source.choice(words[lang]) + str(source.randrange(9)) for _ in range(n))

    rows = [(i, text(lang := ("en", "pt")[i % 2], 60), lang, "hot" if i % 3 else f"s{i % 5}") for i in range(120)]
    rows += [(200, rows[4][1], "en", "copy"), (201, rows[4][1].upper(), None, None),
             (202, text("en", 20) + " " + ITEM + " " + text("en", 20), "en", "leak"),
             (203, text("en", 60_000), "en", "long"), (204, None, None, None), (205, "", "en", "hot"),
             (206, "12 34", "pt", "hot"), (None, text("pt", 50), "pt", "hot"), rows[7]]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "x", 1, "y", 2) for r in rows], COLUMNS)
    folder = new_work_dir(spark, "pipeline-test")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def ids(docs):
    return sorted(-1 if r.doc_id is None else r.doc_id for r in docs.select("doc_id").collect())


def test_each_stage_drops_what_it_should_and_nothing_else(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    every = ids(docs)
    # 205 has no words and joins the group of 204, which has no text.
    gone = [{204, 205, 206}, {200, 201, 205}, {202}]
    for (_, stage), dropped in zip(corpus_pipeline.STAGES, gone):
        kept = stage(spark, docs, corpus)
        assert kept.columns == docs.columns
        left = [i for i in every if i not in dropped]
        # Document 7 stands in the table twice, which is a duplicate too.
        assert ids(kept) == (sorted(set(left)) if stage is corpus_pipeline.drop_near_duplicates else left)
    # Without the one text that outweighs all others, a part is left out.
    even = docs.where("doc_id is null or doc_id <> 203")
    mixed = corpus_pipeline.mix_to_weights(spark, even, corpus)
    assert mixed.columns == docs.columns and 0 < mixed.count() < even.count()
    assert ids(corpus_pipeline.shard(spark, docs, corpus)) == every


def test_the_whole_pipeline_and_an_empty_corpus(spark, corpus):
    placed = corpus_pipeline.run(spark, corpus)
    assert {"shard", "slot"} <= set(placed.columns)
    assert not {200, 201, 202, 204, 205, 206} & set(ids(placed))
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0
