"""The corpus jobs over a folder of tables, each ``f(spark, tables_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm import (archive, decontaminate, language, masked_lm, mixing, near_dedup, personal_data,
                          ranked_search, set_join, sharding, source_audit, top_k, toxicity)
from carteira.workspace import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out() -> Column:
    """Every fifth document, by checksum of its id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word
    shingles, linked at two differing bits or fewer."""
    return near_dedup.near_duplicates(spark, _table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", held_out())
    model = language.train(docs.where("not held_out"))
    return language.identify(docs, model, ["doc_id", "held_out"])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones not held out."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", held_out())
    model = toxicity.train(docs.where("not held_out"), _table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model, ["doc_id", "held_out"])


def text_form() -> Column:
    """A document's domain by its length: note, article or book."""
    return (F.when(F.coalesce(F.length("text"), F.lit(0)) < 600, "note")
            .when(F.length("text") < 4000, "article").otherwise("book"))


#: Articles before books before notes; twice as much English as of any other
#: language in books.
MIX_WEIGHTS = {("note",): 1.0, ("article",): 6.0, ("book",): 3.0, ("book", "en"): 2.0}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents chosen for a training mix of 80 % of all tokens, by form,
    language and source; a document may come in two epochs."""
    docs = _table(spark, tables_dir, "documents")
    levels = {"domain": text_form(), "lang": F.col("lang"), "source": F.col("source")}
    chosen = mixing.mix(spark, docs, levels, share=0.8, weights=MIX_WEIGHTS, max_epochs=2, seed=7)
    return chosen.select("doc_id", "epoch", text_form().alias("domain"), "lang", "source",
                         mixing.token_count(F.col("text")).alias("tokens"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts along a Hilbert curve over language,
    source and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.hilbert_shards(rows, ["lang", "source", "size"], shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all."""
    docs = _table(spark, tables_dir, "documents")
    return masked_lm.score(docs, masked_lm.train(docs))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, exactly."""
    return top_k.top_k(spark, _table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a web archive and read back from it."""
    folder = new_work_dir(spark, "web-archive")
    if ":/" not in folder:
        folder = f"file://{folder}"
    index = archive.write_archive(spark, _table(spark, tables_dir, "pages"), folder, "2024-01-01T00:00:00Z")
    return archive.read_archive(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that copy or paraphrase benchmark items."""
    return decontaminate.find_leaks(spark, _table(spark, tables_dir, "documents"),
                                    _table(spark, tables_dir, "benchmark"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document; the counts and the digest cover exact
    matches, ``spans`` also those that the classifier adds."""
    found = personal_data.find_personal_data(spark, _table(spark, tables_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.BASE]
    return found.select("doc_id", *counts, F.sha2(text("base").cast("binary"), 256).alias("base_sha256"),
                        text("spans").alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by shared three-word shingles, 85 in a hundred or
    more; the first document of a group is kept."""
    found = set_join.near_duplicate_sets(spark, _table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.rank_documents(spark, _table(spark, tables_dir, "documents"),
                                        _table(spark, tables_dir, "benchmark"), k=50)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which words."""
    return source_audit.audit_sources(spark, _table(spark, tables_dir, "documents"))
