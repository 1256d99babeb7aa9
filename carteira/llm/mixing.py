"""Choosing documents to meet target weights of a source tree.

A tree of sources (say domain, language, source) carries a weight at every
node, relative to its siblings.  A token budget flows from the root to the
leaves.  A node that holds less text than its share hands the rest to its
siblings; only what they cannot take either goes to the siblings of its
parent.  Every leaf then fills its share from seeded epochs: whole passes over
its documents, and of the last pass the prefix that comes closest to the rest.

Only totals per leaf and per slice of a leaf are gathered.  A leaf's prefix
ends at one (hash, key) cut, so documents are chosen where they lie and their
texts are never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carteira.llm.batches import keep

#: Rows of a leaf ranked in one window partition, on average.
SLICE_ROWS = 4096
#: Leaves up to this number are broadcast; more are joined by shuffling.
BROADCAST_LEAVES = 20_000

Weights = dict[tuple[str, ...], float]


def token_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(levels: list[str], depth: int, weights: Weights) -> Column:
    """Weight of a row's node at ``depth``; nodes without one weigh 1."""
    found = F.lit(1.0)
    for path, weight in weights.items():
        if len(path) == depth:
            match = F.lit(True)
            for level, value in zip(levels, path):
                match = match & F.col(level).eqNullSafe(F.lit(value))
            found = F.when(match, F.lit(float(weight))).otherwise(found)
    return found


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: float, weights: Weights,
                 max_epochs: int) -> DataFrame:
    """``leaves`` (levels, tokens) with ``budget``, the tokens each should give.

    Budgets add up to ``budget``, or to all that the leaves can give in
    ``max_epochs`` passes.  A node of weight 0 gives nothing.
    """
    for depth in range(1, len(levels) + 1):
        leaves = leaves.withColumn(f"weight_{depth}", _weight(levels, depth, weights))
    allowed = F.least(*[F.col(f"weight_{d}") for d in range(1, len(levels) + 1)], F.lit(1.0)) > 0
    leaves = leaves.withColumn("room", F.when(allowed, F.col("tokens") * float(max_epochs)).otherwise(0.0))
    shares = leaves.agg(F.least(F.coalesce(F.sum("room"), F.lit(0.0)), F.lit(float(budget))).alias("share"))
    shares = shares.withColumn("root", F.lit(0))
    leaves = leaves.withColumn("root", F.lit(0))
    for depth in range(1, len(levels) + 1):
        parent, node = ["root", *levels[:depth - 1]], ["root", *levels[:depth]]
        nodes = leaves.groupBy(*node).agg(F.sum("room").alias("room"),
                                          F.first(f"weight_{depth}").alias("weight"))
        nodes = nodes.withColumn("weight", F.when(F.col("room") > 0, F.col("weight")).otherwise(0.0))
        shares = _join(nodes, shares, parent)
        # Siblings in the order in which a rising common level fills them.
        fill = Window.partitionBy(*parent).orderBy(
            F.expr("try_divide(room, weight)").asc_nulls_first(), *levels[:depth])
        filled = F.coalesce(F.sum("room").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
        shares = (shares.withColumn("filled", filled).withColumn("open_weight", open_weight)
                  .withColumn("level", F.expr("try_divide(share - filled, open_weight)"))
                  .withColumn("full", F.expr("weight = 0 or level * weight >= room")))
        common = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy(*parent))
        shares = (shares.withColumn("common", common)
                  .select(*node, F.expr("case when full then room else common * weight end").alias("share")))
    return _join(leaves, shares, ["root", *levels]).select(
        *levels, "tokens", "documents", F.col("share").alias("budget"))


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys where null equals null, keeping the left keys."""
    right = right.select(*[F.col(k).alias(f"_{k}") if k in keys else F.col(k) for k in right.columns])
    match = F.lit(True)
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return left.join(right, match).drop(*[f"_{k}" for k in keys])


def mix(spark: SparkSession, docs: DataFrame, levels: dict[str, Column], share: float,
        weights: Weights | None = None, max_epochs: int = 1, seed: int = 0,
        key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` chosen to meet the weights, with ``epoch`` (from 0).

    ``levels`` names the tree's levels from the top with their columns, ``share``
    is the budget as a part of all tokens, and ``weights`` maps paths of values
    to weights.  A document comes once for every epoch that takes it.  A null
    value of a level is a node of its own.  Documents without words cost
    nothing: they come with every epoch their leaf begins, up to its cut.  A
    column of ``docs`` named epoch is replaced.  An empty table stays empty.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    own = F.col(f"`{key}`")
    placed = [column.cast("string").alias(n) for n, column in zip(names, levels.values())]
    counted = keep(spark, docs.select(*placed, own.alias("key"),
                                      token_count(F.col(f"`{text}`")).alias("tokens")), "mix-tokens")
    leaves = counted.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents"))
    total = counted.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    named = {tuple(path): w for path, w in (weights or {}).items()}
    budgets = leaf_budgets(leaves, names, share * total, named, max_epochs)
    plan = keep(spark, budgets.select(
        *names, F.expr("coalesce(floor(try_divide(budget + 1e-6, tokens)), 0)").alias("whole"),
        F.expr("cast(budget + 1e-6 as long)").alias("budget"), F.col("tokens").alias("leaf_tokens"),
        F.ceil(F.col("documents") / SLICE_ROWS).alias("slices"))
        .withColumn("rest", F.expr("budget - whole * leaf_tokens")), "mix-leaves")
    few = plan.count() <= BROADCAST_LEAVES
    small = F.broadcast if few else (lambda df: df)

    def ranked(rows: DataFrame) -> DataFrame:
        """Each row's place in its leaf's last, partial epoch."""
        rows = _join(rows, small(plan), names)
        return rows.withColumn("rank", F.xxhash64(F.lit(seed), "whole", "key")).withColumn(
            "slice", F.expr("cast(floor((rank / 18446744073709551616D + 0.5D) * slices) as long)"))

    rows = ranked(counted)
    earlier = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy(*names, "slice", "rest").agg(F.sum("tokens").alias("slice_tokens"))
              .withColumn("before", F.coalesce(F.sum("slice_tokens").over(earlier), F.lit(0))))
    crossed = slices.where("before <= rest and before + slice_tokens > rest").select(*names, "slice", "before")
    inside = _join(rows, crossed, [*names, "slice"])
    so_far = Window.partitionBy(*names).orderBy("rank", "key").rowsBetween(Window.unboundedPreceding, 0)
    # The row that crosses the budget ends the prefix; it belongs to it if that
    # brings the leaf closer to its budget.
    cuts = (inside.withColumn("sum", F.col("before") + F.sum("tokens").over(so_far))
            .where("sum > rest")
            .withColumn("taken", F.expr("sum - rest <= rest - (sum - tokens)"))
            .groupBy(*names).agg(F.min(F.struct("rank", "key", "taken")).alias("cut")))
    cuts = keep(spark, cuts, "mix-cuts")

    chosen = ranked(docs.select(*placed, own.alias("key"), F.struct("*").alias("row")))
    match = F.lit(True)
    cuts = cuts.select(*[F.col(n).alias(f"_{n}") for n in names], "cut")
    for n in names:
        match = match & F.col(n).eqNullSafe(F.col(f"_{n}"))
    chosen = chosen.join(small(cuts), match, "left")
    partial = F.expr("""rest > 0 and (cut is null or struct(rank, key) < struct(cut.rank, cut.key)
        or (cut.taken and rank = cut.rank and key <=> cut.key))""")
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != "epoch"]
    return (chosen.withColumn("passes", F.col("whole") + partial.cast("long"))
            .where("passes > 0")
            .select(*kept, F.explode(F.sequence(F.lit(0), F.col("passes").cast("int") - 1)).alias("epoch")))
