"""The best-matching documents of every query text, exactly.

A document is a vector of term impacts, a query a vector of term weights, and the
score is their product in integers.  Documents are laid in order of length and
read in buckets:

* a bucket is left out for a query whose length times the bucket's greatest
  length stays below the query's cutoff, by the Cauchy-Schwarz inequality;
* inside, the exact products of the query's heaviest terms plus a bound on all
  others leave few documents;
* these are scored in full, in integers.

The cutoff starts at the k-th best score among the longest vectors and rises as
better documents are found, so nothing that belongs in a result is ever left out.

Texts are read once and kept as term counts.  Queries are taken in blocks of
bounded size; each block reads those counts, never the texts.
"""

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carteira.llm.batches import keep, map_batches
from carteira.llm.words import WORD_BYTES

#: Terms of the queries that are held in memory together.
BLOCK_TERMS = 1_000_000
#: Documents in a bucket; documents that set the first cutoffs.
BUCKET, HEAD = 2048, 8192
#: Heaviest terms of a query that bound a document's score.
HEAVY = 6
SCORED = "query int, doc_id long, score long"


def term_counts(docs: DataFrame, id_column: str) -> DataFrame:
    """(id_column, n, terms, counts): how often each term occurs in a text.

    Terms are runs of ASCII letters, digits and all other characters beyond ASCII,
    with A-Z lower-cased; they are kept as 64-bit hashes.  A null text has none.
    """
    def work(batches):
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            found = [Counter((text or "").encode("utf-8", "surrogatepass").lower().translate(WORD_BYTES).split())
                     for text in batch["text"]]
            yield {id_column: batch[id_column], "n": [c.total() for c in found],
                   "terms": [np.fromiter(map(digest, c), np.uint64, len(c)).view(np.int64) for c in found],
                   "counts": [np.fromiter(c.values(), np.int32, len(c)) for c in found]}

    return map_batches(docs.select(F.col(id_column).cast("long"), F.col("text").cast("string")),
                       f"{id_column} long, n long, terms array<long>, counts array<int>", work)


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of every element of a list column."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(zero_copy_only=False)


def impact_vectors(counts: DataFrame, vocabulary: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """(doc_id, length, places, impacts): each document's impacts for the terms
    of the sorted ``vocabulary``; documents without any are left out."""
    def run(batches):
        for batch in batches:
            row, term = _lists(batch["terms"])
            tf = _lists(batch["counts"])[1].astype(np.int64)
            place = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
            held = vocabulary[place] == term
            row, place, tf = row[held], place[held], tf[held]
            size = 50 + 50 * batch["n"].to_numpy()[row] * n_docs // n_terms
            impact = 1_000_000_000 * tf // (1000 * tf + 20 * size)
            square = np.bincount(row, impact.astype(float) ** 2, minlength=batch.num_rows)
            some = np.flatnonzero(square)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows)[some])])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(some)), pa.array(np.sqrt(square[some])),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(place, pa.int32())),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(impact, pa.int64()))],
                names=["doc_id", "length", "places", "impacts"])

    return counts.mapInArrow(run, "doc_id long, length double, places array<int>, impacts array<long>")


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search(vectors: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], cutoffs: np.ndarray, k: int) -> DataFrame:
    """(query, doc_id, score): per task, each query's best k documents with a
    score above 0 and not below its cutoff.

    ``queries`` holds the places and integer weights of each one's terms, heaviest
    first.  ``vectors`` come longest first within a partition.
    """
    def run(batches):
        cut = cutoffs.copy()
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        lengths = [float(np.sqrt((weights.astype(float) ** 2).sum())) for _, weights in queries]
        for whole in batches:
            for at in range(0, whole.num_rows, BUCKET):
                batch = whole.slice(at, BUCKET)
                ids, length = batch["doc_id"].to_numpy(), batch["length"].to_numpy()
                row, place = _lists(batch["places"])
                impact = _lists(batch["impacts"])[1]
                order = np.argsort(place, kind="stable")
                row, place, impact = row[order], place[order], impact[order]
                longest = float(length.max())
                for number, (places, weights) in enumerate(queries):
                    if lengths[number] * longest * (1 + 1e-9) < cut[number]:
                        continue
                    starts, ends = np.searchsorted(place, places), np.searchsorted(place, places, side="right")
                    score, square = np.zeros(len(ids), np.int64), np.zeros(len(ids))
                    for a, b, weight in zip(starts[:HEAVY], ends[:HEAVY], weights):
                        score[row[a:b]] += weight * impact[a:b]
                        square[row[a:b]] += impact[a:b].astype(float) ** 2
                    others = np.sqrt((weights[HEAVY:].astype(float) ** 2).sum())
                    bound = score + others * np.sqrt(np.maximum(length * length * (1 + 1e-9) - square, 0))
                    alive = bound * (1 + 1e-9) >= cut[number]
                    if not alive.any():
                        continue
                    for a, b, weight in zip(starts[HEAVY:], ends[HEAVY:], weights[HEAVY:]):
                        held = alive[row[a:b]]
                        score[row[a:b][held]] += weight * impact[a:b][held]
                    good = np.flatnonzero(alive & (score >= max(cut[number], 1)))
                    if len(good):
                        found = np.concatenate([best[number][0], ids[good]])
                        scores = np.concatenate([best[number][1], score[good]])
                        top = _best(found, scores, k)
                        best[number] = found[top], scores[top]
                        if len(top) == k:
                            cut[number] = max(cut[number], scores[top[-1]])
        for number, (ids, scores) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number, np.int32)), pa.array(ids),
                                                  pa.array(scores)], names=["query", "doc_id", "score"])

    return vectors.mapInArrow(run, SCORED)


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of every item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Only scores above 0
    count; equal ones are ranked by ascending doc_id.  Null and empty texts match
    nothing, and an item without known terms gives no rows.  Rows of one item_id
    make one query of all their terms.  A document without an id takes no part in
    the ranking; a repeated row is ranked each time.  Other columns are ignored.
    """
    counts = keep(spark, term_counts(docs, "doc_id"), "term-counts")
    n_docs, n_terms = counts.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    wanted = keep(spark, term_counts(items, "item_id").select("item_id", F.explode("terms").alias("term")).distinct(),
                  "query-terms")
    holding = (counts.select(F.explode("terms").alias("term")).join(wanted.select("term").distinct(), "term", "left_semi")
               .groupBy("term").agg(F.count("*").alias("df")))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = keep(spark, wanted.join(holding, "term").select("item_id", "term", weight.alias("weight"))
                    .where("weight > 0"), "weighted-terms")
    blocks = 1 + weighted.count() // BLOCK_TERMS
    ranked = []
    for block in range(blocks):
        rows = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        ranked.append(keep(spark, _rank_block(counts, rows, n_docs, n_terms, k), "ranked-documents"))
    return reduce(DataFrame.unionByName, ranked)


def _rank_block(counts: DataFrame, rows: pa.Table, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ranking for one block of queries, given as (item_id, term, weight)."""
    spark = counts.sparkSession
    rows = rows.sort_by([("item_id", "ascending"), ("weight", "descending"), ("term", "ascending")])
    if not rows.num_rows:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    vocabulary, places = np.unique(rows["term"].to_numpy(), return_inverse=True)
    weights, items = rows["weight"].to_numpy(), rows["item_id"].to_pylist()
    starts = [i for i, item in enumerate(items) if i == 0 or item != items[i - 1]]
    queries = [(places[a:b], weights[a:b]) for a, b in zip(starts, [*starts[1:], len(items)])]
    # Longest first, across partitions and within each.
    vectors = keep(spark, impact_vectors(counts.where("doc_id is not null"), vocabulary, n_docs, n_terms)
                   .repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")), "impact-vectors")
    head = vectors.orderBy(F.desc("length")).limit(HEAD)
    cutoffs = np.zeros(len(queries), np.int64)
    reached = search(head.coalesce(1), queries, cutoffs, k).groupBy("query").agg(
        F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
    for query, _, least in reached.collect():
        cutoffs[query] = least
    ids = spark.createDataFrame([(n, items[start]) for n, start in enumerate(starts)], "query int, item_id long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return (search(vectors, queries, cutoffs, k).withColumn("rank", place).where(F.col("rank") <= k)
            .join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
