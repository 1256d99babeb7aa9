"""Shards along a Hilbert curve over document metadata.

Every dimension is quantised into at most 2**order steps by its own quantiles,
text by those of its whole values.
The steps are coordinates of a cell of a cube, cells are ordered along a
Hilbert curve, and the ordered rows are cut into runs.  Neighbours on the curve
are neighbours in every dimension, so a shard's minimum and maximum of each
column stay close together and readers skip shards on any of them.

Positions come from counts: rows per cell and per slice of a cell are added up
along the curve, and only rows of one slice are ranked together.  A cell that
holds a third of all rows is spread over as many slices as it needs.

The result's partitions are stretches of the curve within one shard, in its order.
Written as they are, each file holds rows of one shard only.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carteira.llm.batches import keep

#: Rows ranked in one window partition, on average.
SLICE_ROWS = 4096
#: Rows of one partition of the result, at most.
FILE_ROWS = 1 << 16


def hilbert_index(coordinates: list[Column], order: int) -> Column:
    """Position along the Hilbert curve of a cell, coordinates 0 .. 2**order - 1.

    Skilling's transform: undo the rotations from the highest bit down, then
    Gray-encode; the result's bits interleave the dimensions.
    """
    n = len(coordinates)
    steps = [(1 << bit, dim) for bit in range(order - 1, 0, -1) for dim in range(n)]

    def turn(axes: Column, step: Column) -> Column:
        bit, dim = step["bit"], step["dim"]
        own, first = F.get(axes, dim), F.get(axes, F.lit(0))
        is_set = own.bitwiseAND(bit) != 0
        swap = F.when(is_set, F.lit(0)).otherwise(first.bitwiseXOR(own).bitwiseAND(bit - 1))
        flip = F.when(is_set, bit - 1).otherwise(swap)
        return F.transform(axes, lambda v, k: F.when(k == 0, v.bitwiseXOR(flip))
                           .when(k == dim, v.bitwiseXOR(swap)).otherwise(v))

    axes = F.array(*[c.cast("int") for c in coordinates])
    if steps:
        axes = F.aggregate(F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(d).alias("dim"))
                                     for b, d in steps]), axes, turn)

    places = F.array(*[F.struct(F.lit(1 << bit).alias("bit"), F.lit(dim).alias("dim"))
                       for bit in range(order - 1, -1, -1) for dim in range(n)])
    return F.aggregate(
        places, F.struct(axes.alias("axes"), F.lit(0).cast("long").alias("index")),
        lambda state, place: F.struct(
            state["axes"].alias("axes"),
            (state["index"] * 2 + (
                (F.get(state["axes"], place["dim"]).bitwiseAND(place["bit"]) != 0).cast("long")
                .bitwiseXOR(state["index"].bitwiseAND(F.lit(1)))
            )).alias("index")),
        lambda state: state["index"])


def _text_cuts(docs: DataFrame, name: str, steps: int) -> list[str]:
    """The whole values at the ``steps`` - 1 inner quantiles of a column's rows.

    Rows are counted per distinct value; ranges of values are added up side by
    side, so that a column of long unique texts is never sorted in one task.
    """
    values = docs.select(F.col(f"`{name}`").cast("string").alias("value")).where("value is not null")
    counts = keep(docs.sparkSession, values.groupBy("value").agg(F.count("*").alias("n"))
                  .repartitionByRange("value").withColumn("part", F.spark_partition_id()), "value-counts")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("n").alias("rows"))
    total = parts.agg(F.sum("rows")).first()[0] or 0
    starts = parts.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    ranked = counts.join(F.broadcast(starts), "part").select(
        "value", (F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))).alias("rank"))
    return [c for c in ranked.agg(*[F.min(F.when(F.col("rank") * steps >= i * total, F.col("value")))
                                    for i in range(1, steps)]).first() if c is not None]


def _cells(docs: DataFrame, dimensions: list[str], order: int) -> Column:
    """Curve position of a row's cell.  Nulls take the first step."""
    steps = 2 ** order
    numeric = [name for name in dimensions if isinstance(docs.schema[name].dataType, T.NumericType)]
    values = {name: F.col(f"`{name}`").cast("double" if name in numeric else "string") for name in dimensions}
    shares = [i / steps for i in range(1, steps)]
    cuts = dict(zip(numeric, docs.agg(*[F.percentile_approx(values[name], shares, 10000)
                                        for name in numeric]).first())) if numeric else {}
    cuts |= {name: _text_cuts(docs, name, steps) for name in dimensions if name not in numeric}

    def step(value: Column, found: list | None) -> Column:
        # Each comparison stands alone: an array of no limits would have no type.
        below = [(F.lit(c) < value).cast("int") for c in sorted(set(found or []))]
        return F.when(value.isNull(), 0).otherwise(sum(below, F.lit(0)))

    return hilbert_index([step(values[name], cuts[name]) for name in dimensions], order)


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int = 16,
                   key: str = "doc_id", order: int = 4) -> DataFrame:
    """``docs`` with ``shard`` (0 .. shards - 1) and ``slot`` (from 0, gapless).

    Shards are runs of the curve and differ by at most one row.  Rows of one
    cell are ordered by a hash of ``key``, then by ``key``.  Repeated rows and
    null keys take slots of their own; of equal keys, which comes first is
    open.  Columns of ``docs`` named shard or slot are replaced.  An empty
    table stays empty; with fewer rows than shards, some shards are empty.
    """
    if order * len(dimensions) > 16:
        raise ValueError("at most 2**16 cells: lower order or name fewer dimensions")
    rows = docs.select(_cells(docs, dimensions, order).alias("cell"),
                       F.col(f"`{key}`").alias("key"), F.struct("*").alias("row"))
    # At most 2**16 cells: one small table, safe to broadcast and to order whole.
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("cell").agg(F.count("*").alias("cell_rows")).select(
        "cell", F.coalesce(F.sum("cell_rows").over(before), F.lit(0)).alias("cell_start"),
        F.ceil(F.col("cell_rows") / SLICE_ROWS).alias("slices"))
    rows = rows.join(F.broadcast(cells), "cell").withColumn(
        "slice", F.pmod(F.xxhash64("key"), F.col("slices")))
    earlier = (Window.partitionBy("cell").orderBy("slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    slices = (rows.groupBy("cell", "slice", "cell_start").agg(F.count("*").alias("slice_rows"))
              .select("cell", "slice", (F.col("cell_start") + F.coalesce(
                  F.sum("slice_rows").over(earlier), F.lit(0))).alias("slice_start")))
    total = docs.count()
    within = F.row_number().over(Window.partitionBy("cell", "slice").orderBy("key")) - 1
    placed = (rows.select("cell", "slice", "key", "row").join(slices, ["cell", "slice"])
              .withColumn("position", F.col("slice_start") + within)
              .withColumn("shard_no", F.expr(f"position * {shards} div {max(total, 1)}")))
    first = F.expr(f"(shard_no * {total} + {shards - 1}) div {shards}")
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    result = placed.select(*kept, F.col("shard_no").cast("int").alias("shard"),
                           (F.col("position") - first).alias("slot"))
    shard_rows = max(1, -(-total // shards))
    files = -(-shard_rows // FILE_ROWS)
    return result.repartitionById(
        shards * files, F.expr(f"int(shard * {files} + slot * {files} div {shard_rows})")).sortWithinPartitions("slot")
