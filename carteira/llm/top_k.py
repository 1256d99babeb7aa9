"""Exact nearest vectors by integer inner product, with one uniform threshold.

A score is the sum of partial scores over slices of the components.  Vectors
and queries travel in blocks, and every block of vectors meets every block of
queries once per phase:

1. Each block lists its best entries by every slice.  The k-th best exact score
   among a query's listed entries is a safe cutoff: k vectors reach it.
2. The cutoff goes back to all blocks.  A vector whose partial score stays
   below cutoff / slices in every slice cannot reach the cutoff; all others are
   collected.
3. A block returns the k best of them.

Both passes compute every score: a block's partial scores are dense matrix
products, and their sum is the score.  The cutoff spares the ranking and the
exchange of entries that cannot be among the best, not their scoring.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carteira.llm.batches import keep, map_batches

SLICES = 4
VECTORS, QUERIES = 8192, 512
LOWEST = -(1 << 62)
PACK = "ids binary, vectors binary, keys binary, cutoffs binary"


def integer_vectors(rows: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector): components as floor(scale * x).  Vectors that are null,
    have a null vec_id or hold null or non-finite components are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _packed(rows: DataFrame, size: int, width: int) -> DataFrame:
    """Blocks of at most ``size`` vectors, padded with zeros to ``width``."""

    def work(batches):
        for batch in batches:
            for at in range(0, len(batch["vec_id"]), size):
                part = slice(at, at + size)
                vectors = np.zeros((len(batch["vec_id"][part]), width), dtype=np.int64)
                for row, vector in zip(vectors, batch["vector"][part]):
                    row[:len(vector)] = vector
                yield {"ids": [np.array(batch["vec_id"][part], dtype=np.int64).tobytes()],
                       "vectors": [vectors.tobytes()],
                       "keys": [np.array(batch["key"][part], dtype=np.int64).tobytes()],
                       "cutoffs": [np.array(batch["cutoff"][part], dtype=np.int64).tobytes()]}

    return map_batches(rows, PACK, work)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Marks the k highest of every row, and all that equal the k-th."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, dtype=bool)
    return scores >= np.partition(scores, -k, axis=1)[:, -k][:, None]


def _compare(vectors: DataFrame, queries: DataFrame, slots: int, width: int, k: int,
             listing: bool) -> DataFrame:
    """(key, query_id, vec_id, score): the best entries of every block for every query,
    chosen from its lists (``listing``) or from all that may reach the cutoff."""
    edges = np.linspace(0, width, SLICES + 1).astype(int)

    def work(batches) -> Iterator[dict[str, list]]:
        for batch in batches:
            for row in zip(*(batch[c] for c in ("ids", "vectors", "q_ids", "q_vectors", "q_keys", "q_cutoffs"))):
                ids, matrix, q_ids, q_matrix, keys, cutoffs = (np.frombuffer(x, dtype=np.int64) for x in row)
                matrix, q_matrix = matrix.reshape(len(ids), width), q_matrix.reshape(len(q_ids), width)
                largest = float(np.abs(matrix).max(initial=0)) * float(np.abs(q_matrix).max(initial=0))
                if largest * width * SLICES < 2.0 ** 53:  # then floating point is exact, and fast
                    matrix, q_matrix = matrix.astype(np.float64), q_matrix.astype(np.float64)
                own = q_ids[:, None] == ids[None, :]
                total, wanted = np.zeros(own.shape, dtype=matrix.dtype), np.zeros(own.shape, dtype=bool)
                for a, b in zip(edges, edges[1:]):
                    partial = q_matrix[:, a:b] @ matrix[:, a:b].T
                    total += partial
                    wanted |= _best(partial, k + 1) if listing else partial * SLICES >= cutoffs[:, None]
                wanted &= ~own
                if not listing:
                    wanted &= total >= cutoffs[:, None]
                found = {"key": [], "query_id": [], "vec_id": [], "score": []}
                for key, query, scores, chosen in zip(keys, q_ids, total, wanted):
                    at = np.flatnonzero(chosen)
                    at = at[np.lexsort((ids[at], -scores[at]))[:k]]
                    found["key"].append(np.full(len(at), key))
                    found["query_id"].append(np.full(len(at), query))
                    found["vec_id"].append(ids[at])
                    found["score"].append(scores[at].astype(np.int64))
                yield {name: np.concatenate(parts) for name, parts in found.items()}

    asked = queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns],
                           F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    return map_batches(vectors.join(asked, "slot").drop("slot", "keys", "cutoffs"),
                       "key long, query_id long, vec_id long, score long", work)


def top_k(spark: SparkSession, rows: DataFrame, is_query: str, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest scores for
    every row of ``rows`` (vec_id, embedding) that ``is_query`` selects.

    Ties go to the smaller vec_id.  A query never finds its own vec_id.  With
    fewer than k other vectors, all are returned.  Vectors of different length
    count as padded with zeros.  Scores are 64-bit integers and wrap beyond
    them.  Repeated rows are found once each, and equal query rows are one query;
    different vectors under one vec_id are queries with k results each.  An empty
    table gives no rows.
    """
    numbers = integer_vectors(rows, scale).withColumns(
        {"key": F.lit(0).cast("long"), "cutoff": F.lit(LOWEST).cast("long")})
    width = numbers.agg(F.max(F.size("vector"))).first()[0] or 1
    packs = keep(spark, _packed(numbers, VECTORS, width), "vector-blocks")
    blocks = packs.count()
    if not blocks:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    slots = max(min(blocks, 64), blocks // 64)
    packs = packs.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    # Written once, so that a query has the same key in all phases.
    asked = keep(spark, numbers.where(is_query).distinct().withColumn("key", F.monotonically_increasing_id()),
                 "queries")
    order = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    listed = _compare(packs, _packed(asked, QUERIES, width), slots, width, k, listing=True)
    cutoffs = (best(listed).groupBy("key").agg(F.min("score").alias("found"), F.count("*").alias("n"))
               .where(F.col("n") >= k).select("key", "found"))
    asked = (asked.join(cutoffs, "key", "left")
             .select("vec_id", "vector", "key", F.coalesce("found", "cutoff").alias("cutoff")))
    found = _compare(packs, keep(spark, _packed(asked, QUERIES, width), "query-blocks"),
                     slots, width, k, listing=False)
    return best(found).select("query_id", "rank", "vec_id", "score")
