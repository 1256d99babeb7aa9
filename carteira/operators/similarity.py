"""Nearest index by composition: cosine similarity of weight vectors.

Each index on a day is a sparse vector from code to weight.  The dot
product of two indexes is a sum over their shared codes, but joining all
holders of a code would emit every pair of them, and one code sits in almost
every index.  Pairs are therefore found in two steps, the same for all codes:

* every index is paired with the leaders (largest normalised weight) of each of
  its codes, and these pairs are scored exactly over all codes;
* the best score found so far, L, bounds what a missed partner could reach:
  listing an index's codes rarest first, a partner sharing none of the shortest
  prefix whose remaining weight has norm at most L + ``slack`` can score at most
  that norm.  Joining only those prefix codes (prefix filtering) adds every
  partner that could still win.

The answer is within ``slack`` of the best for any number of widely held codes,
while pairs are emitted only where exactness needs them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unit_vectors(snap: DataFrame) -> DataFrame:
    """(index_code, codigo, w): weights divided by the index's norm."""
    v = snap.where(F.col("part_pct").isNotNull() & ~F.isnan("part_pct")).select(
        "index_code", "codigo", "part_pct")
    norms = v.groupBy("index_code").agg(F.sqrt(F.sum(F.col("part_pct") ** 2)).alias("norm"))
    return v.join(norms, "index_code").select(
        "index_code", "codigo",
        F.when(F.col("norm") > 0, F.col("part_pct") / F.col("norm")).otherwise(0.0).alias("w"))


def _score(pairs: DataFrame, vec: DataFrame) -> DataFrame:
    """Exact cosine of every (i, j) pair over all shared codes."""
    vi = vec.select(F.col("index_code").alias("i"), "codigo", F.col("w").alias("wi"))
    vj = vec.select(F.col("index_code").alias("j"), "codigo", F.col("w").alias("wj"))
    return (pairs.join(vi, "i").join(vj, ["j", "codigo"])
            .groupBy("i", "j").agg(F.sum(F.col("wi") * F.col("wj")).alias("similarity")))


def _prefix_pairs(vec: DataFrame, holders: DataFrame, bound: DataFrame,
                  slack: float) -> DataFrame:
    """Pairs sharing a code of i's rarest-first prefix, the prefix ending
    where the rest of i's vector has norm at most bound + slack."""
    order = Window.partitionBy("index_code").orderBy(F.col("n_holders"), F.col("codigo"))
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (vec.join(holders, "codigo").join(bound, "index_code", "left")
              .withColumn("_rest_norm", F.sqrt(F.sum(F.col("w") ** 2).over(rest))))
    prefix = ranked.where(F.col("_rest_norm") > F.coalesce("bound", F.lit(0.0)) + slack)
    other = vec.select(F.col("index_code").alias("j"), "codigo")
    return (prefix.select(F.col("index_code").alias("i"), "codigo").join(other, "codigo")
            .where(F.col("i") != F.col("j")).select("i", "j"))


def nearest_neighbours(snap: DataFrame, leaders: int = 2, slack: float = 0.005) -> DataFrame:
    """Per index: the most similar other index and the cosine."""
    vec = unit_vectors(snap).checkpoint()
    holders = vec.groupBy("codigo").agg(F.count("*").alias("n_holders"))
    lead_w = Window.partitionBy("codigo").orderBy(F.col("w").desc(), F.col("index_code"))
    code_leaders = (vec.withColumn("_r", F.row_number().over(lead_w))
                    .where(F.col("_r") <= leaders).select("codigo", F.col("index_code").alias("j")))
    candidates = (vec.select(F.col("index_code").alias("i"), "codigo")
                  .join(code_leaders, "codigo").where(F.col("i") != F.col("j")).select("i", "j").distinct())
    first_scores = _score(candidates, vec).checkpoint()
    bound = first_scores.groupBy(F.col("i").alias("index_code")).agg(
        F.max("similarity").alias("bound"))
    more = _prefix_pairs(vec, holders, bound, slack).join(candidates, ["i", "j"], "left_anti")
    scored = first_scores.unionByName(_score(more.distinct(), vec))
    best = scored.groupBy("i").agg(
        F.max(F.struct("similarity", F.col("j").alias("j"))).alias("b"))

    # An index sharing no code with any other still has a neighbour at
    # cosine 0: the smallest other index code of the day.  The two smallest
    # codes are two scalars, fetched as such.
    indexes = snap.select("index_code").distinct()
    first = indexes.agg(F.min("index_code")).first()[0]
    second = indexes.where(F.col("index_code") != F.lit(first)).agg(
        F.min("index_code")).first()[0] if first is not None else None
    fallback = (F.when(F.col("index_code") != F.lit(first), F.lit(first))
                .otherwise(F.lit(second)))
    out = indexes.join(best, indexes.index_code == best.i, "left")
    neighbour = F.coalesce(F.col("b.j"), fallback)
    return out.select(
        "index_code", neighbour.alias("neighbour"),
        F.when(neighbour.isNotNull(), F.coalesce(F.col("b.similarity"), F.lit(0.0)))
        .alias("similarity"))
