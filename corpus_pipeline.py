"""From a table of documents to the shards of a training corpus.

    run(spark, tables_dir)

Each stage takes all documents that the one before it kept, and its result is
written as Parquet and read back before the next begins.  All but the last
return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm import decontaminate, language, mixing, near_dedup, sharding
from carteira.llm.batches import keep
from carteira.llm.queries import MIX_WEIGHTS, text_form


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language: null, without letters, or unplaceable."""
    return language.in_known_language(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates, keep one row, of the smallest id."""
    return near_dedup.keep_first_of_group(spark, docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy or paraphrase an item of the ``benchmark`` table."""
    return decontaminate.without_leaks(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose 80 % of all tokens by form, language and source, in one epoch."""
    levels = {"domain": text_form(), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix(spark, docs, levels, share=0.8, weights=MIX_WEIGHTS, seed=7).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add shard and slot: sixteen equal runs of a curve over language, source
    and length."""
    return sharding.hilbert_shards(docs, ["lang", "source", "n_chars"], shards=16)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing to target weights", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
