"""Daily and monthly analytics over snapshots and refined rows.

Aggregates are plain ``groupBy`` aggregations, which Spark combines
map-side: a constituent held by every index (one code can be a tenth of all
rows) is pre-aggregated per task before any shuffle.  Rankings use a
``row_number`` filter, which Spark plans as a per-partition group limit
before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.time import month_start
from carteira.operators.refine import SERIES
from carteira.operators.snapshots import PARTITION

def _number():
    return F.col("part_pct").isNotNull() & ~F.isnan("part_pct")


def daily_index_totals(snap: DataFrame) -> DataFrame:
    """Per (index_code, anomesdia): constituents, weight and quantity sums."""
    return snap.groupBy(*PARTITION).agg(
        F.count("*").alias("n_constituents"),
        F.sum("part_pct").alias("weight_sum"),
        F.sum("qtde_teorica").alias("qty_sum"),
        F.count(F.when(F.col("part_pct") == 0.0, 1)).alias("n_zero_weight"))


def weight_sum_deviation(totals: DataFrame, max_deviation: float = 0.5) -> DataFrame:
    """Snapshots whose weights do not add up to 100 within ``max_deviation``."""
    ws = F.col("weight_sum")
    off = ws.isNull() | F.isnan(ws) | (F.abs(ws - 100.0) > max_deviation)
    return totals.where(off).select(*PARTITION, "weight_sum",
                                    (ws - 100.0).alias("deviation"), "n_constituents")


def _rank_by_weight(df: DataFrame) -> DataFrame:
    w = Window.partitionBy(*PARTITION).orderBy(F.col("part_pct").desc(), F.col("codigo").asc())
    return df.withColumn("weight_rank", F.row_number().over(w))


def top_constituents(snap: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest weights of every index and day."""
    ranked = _rank_by_weight(snap.where(_number()))
    return ranked.where(F.col("weight_rank") <= k).select(
        *PARTITION, "weight_rank", "codigo", "acao", "part_pct")


def cumulative_weight_curve(snap: DataFrame) -> DataFrame:
    """Constituents ranked by weight with the running cumulative weight."""
    w = (Window.partitionBy(*PARTITION).orderBy(F.col("part_pct").desc(), F.col("codigo").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = _rank_by_weight(snap.where(_number()))
    return ranked.select(*PARTITION, "weight_rank", "codigo", "part_pct",
                         F.sum("part_pct").over(w).alias("cum_weight"))


def concentration_by_day(snap: DataFrame, top: int = 5) -> DataFrame:
    """Herfindahl index, effective number of constituents, top-5 share."""
    ranked = _rank_by_weight(snap.where(_number()))
    agg = ranked.groupBy(*PARTITION).agg(
        F.sum(F.pow(F.col("part_pct") / 100.0, 2)).alias("hhi"),
        F.sum(F.when(F.col("weight_rank") <= top, F.col("part_pct"))).alias("top5_share"))
    return agg.select(*PARTITION, "hhi",
                      F.when(F.col("hhi") != 0, 1.0 / F.col("hhi")).alias("effective_n"),
                      "top5_share")


def cross_index_presence(snap: DataFrame) -> DataFrame:
    """Per code and day: indexes holding it, their weight sum and maximum.

    A snapshot holds each code once (rows sharing a code and a file are
    copies, removed by the snapshot), so counting rows counts indexes
    without a distinct-count's extra shuffle.
    """
    return snap.groupBy("codigo", "anomesdia").agg(
        F.count("*").alias("n_indexes"),
        F.sum("part_pct").alias("weight_sum"),
        F.max("part_pct").alias("max_weight"))


def company_weights(snap: DataFrame) -> DataFrame:
    """Weight of each company per index and day over all its codes."""
    return snap.groupBy(*PARTITION, "acao").agg(
        F.count("*").alias("n_codes"),
        F.sum("part_pct").alias("company_weight"),
        F.sum("qtde_teorica").alias("company_qty"))


def tier_migration_matrix(transitions: DataFrame) -> DataFrame:
    """Monthly counts of tier moves (prev_tier -> tier) across all indexes,
    with the mean weight before and after."""
    return transitions.groupBy(month_start("anomesdia").alias("month_start"),
                               "prev_tier", "tier").agg(
        F.count("*").alias("n_moves"),
        F.avg("prev_part_pct").alias("mean_prev_part_pct"),
        F.avg("part_pct").alias("mean_part_pct"))


def tier_counts_by_day(refined: DataFrame) -> DataFrame:
    """Rows and weight per index, day and tier (NULL tier included)."""
    return refined.groupBy(*PARTITION, "nivel_participacao").agg(
        F.count("*").alias("n_rows"), F.sum("part_pct").alias("tier_weight"))


def refined_tier_summary(refined: DataFrame) -> DataFrame:
    """Row count and largest weight per day and tier, all indexes together."""
    return refined.groupBy("anomesdia", "nivel_participacao").agg(
        F.count("*").alias("n_rows"), F.max("part_pct").alias("max_part_pct"))


def daily_top_movers(refined: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest absolute weight changes per index and day."""
    d = F.col("diff_part_pct")
    w = Window.partitionBy(*PARTITION).orderBy(F.abs(d).desc(), F.col("ticker").asc())
    return (refined.where(d.isNotNull() & ~F.isnan(d))
            .withColumn("move_rank", F.row_number().over(w))
            .where(F.col("move_rank") <= k)
            .select(*PARTITION, "move_rank", "ticker", "part_pct", "diff_part_pct"))


def approx_weight_quantiles(refined: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of the day's weights (mergeable
    sketches, so the day's rows never meet in one task)."""
    q = F.percentile_approx("part_pct", [0.5, 0.9, 0.99], accuracy)
    agg = refined.where(_number()).groupBy("anomesdia").agg(
        F.count("*").alias("n_rows"), q.alias("q"))
    return agg.select("anomesdia", "n_rows", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_codes_by_month(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct codes per month, exact row count."""
    return rows.groupBy(month_start("anomesdia").alias("month_start")).agg(
        F.approx_count_distinct("codigo", rsd).alias("approx_codes"),
        F.count("*").alias("n_rows"))


def monthly_weight_extremes(refined: DataFrame) -> DataFrame:
    """Per series and month: lowest, highest, first and last weight."""
    df = refined.where(_number()).withColumn("month_start", month_start("anomesdia"))
    p, d = F.col("part_pct"), F.col("anomesdia")
    agg = df.groupBy(*SERIES, "month_start").agg(
        F.min(F.struct(p, d)).alias("lo"),
        F.min(F.struct((-p).alias("neg"), d)).alias("hi"),
        F.min(F.struct(d, p)).alias("first"),
        F.max(F.struct(d, p)).alias("last"),
        F.count("*").alias("n_days"))
    return agg.select(
        *SERIES, "month_start",
        F.col("lo.part_pct").alias("min_part_pct"), F.col("lo.anomesdia").alias("min_day"),
        (-F.col("hi.neg")).alias("max_part_pct"), F.col("hi.anomesdia").alias("max_day"),
        F.col("first.part_pct").alias("first_part_pct"),
        F.col("last.part_pct").alias("last_part_pct"), "n_days")


def weight_volatility(refined: DataFrame) -> DataFrame:
    """Per series and month: count, mean absolute and sample std of changes."""
    d = F.col("diff_part_pct")
    df = refined.where(d.isNotNull() & ~F.isnan(d)).withColumn(
        "month_start", month_start("anomesdia"))
    return df.groupBy(*SERIES, "month_start").agg(
        F.count("*").alias("n_diffs"),
        F.avg(F.abs(d)).alias("mean_abs_diff"),
        F.stddev_samp(d).alias("stddev_diff"))


def sample_rows(df: DataFrame, keys, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample: each row is kept when a seeded hash
    of its key falls below ``fraction``.

    The decision depends only on the key and the seed, never on partitioning
    or task order, so a rerun (or a retried task) keeps the same rows.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1 << 53)) / float(1 << 53)
    return df.where(u < fraction)
