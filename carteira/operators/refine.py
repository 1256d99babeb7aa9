"""Refinement: day-over-day weight change and weight tier of every series.

A series is (index_code, ticker, acao, tipo): a change of company name or
share type starts a new series.  "Previous" means the previous calendar
day; after a gap the change is NULL.  Differences are raw doubles, never
rounded, and NaN propagates.

One shuffle carries the whole refinement: rows are hash-partitioned by the
series key once, duplicate removal and every window over the series reuse
that partitioning.  A series holds at most one row per day, so no task
ever holds more than a series' history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.tiers import weight_tier
from carteira.operators.snapshots import snapshot_rows
from carteira.schemas import REFINED_COLUMNS

SERIES = ["index_code", "ticker", "acao", "tipo"]
RAW_SERIES = ["index_code", "codigo", "acao", "tipo"]
RENAMES = {"codigo": "ticker", "qtde_teorica": "n_acoes_teoricas"}


def rename_columns(df: DataFrame, mapping: dict[str, str] = RENAMES) -> DataFrame:
    """Raw names to refined names."""
    return df.withColumnsRenamed(mapping)


def classify_tiers(df: DataFrame, col: str = "part_pct",
                   out: str = "nivel_participacao") -> DataFrame:
    """Add the weight tier of ``col``."""
    return df.withColumn(out, weight_tier(col))


def union_snapshots(current: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Bag union by column name; ``previous`` may be absent."""
    return current if previous is None else current.unionByName(previous)


def series_window(keys=SERIES) -> Window:
    return Window.partitionBy(*keys).orderBy("anomesdia")


def value_days_before(value: str, days: int, keys=SERIES) -> Column:
    """``value`` of the same series exactly ``days`` calendar days earlier."""
    return F.first(F.col(value)).over(
        Window.partitionBy(*keys).orderBy(F.unix_date("anomesdia")).rangeBetween(-days, -days))


def period_delta(df: DataFrame, keys=SERIES, value: str = "part_pct",
                 out: str = "diff_part_pct", require_adjacent: bool = True) -> DataFrame:
    """``value`` minus the same series' previous value.

    With ``require_adjacent`` the previous row must lie exactly one calendar
    day earlier, otherwise the difference is NULL.
    """
    w = series_window(keys)
    prev_value = F.lag(value).over(w)
    diff = F.col(value) - prev_value
    if require_adjacent:
        adjacent = F.date_diff(F.col("anomesdia"), F.lag("anomesdia").over(w)) == 1
        diff = F.when(adjacent, diff)
    return df.withColumn(out, diff)


def prepare_snapshots(snapshots: DataFrame) -> DataFrame:
    """Partition distinct snapshot rows by series, renamed to refined names.

    Repartitioning by the series key before removing duplicates lets the
    duplicate removal and the series windows share one shuffle.
    """
    return rename_columns(snapshots.repartition(*RAW_SERIES).dropDuplicates())


def refine_snapshots(snapshots: DataFrame, require_adjacent: bool = True) -> DataFrame:
    """Refined rows of already chosen snapshot rows (raw column names)."""
    df = period_delta(prepare_snapshots(snapshots), require_adjacent=require_adjacent)
    return classify_tiers(df).select(*REFINED_COLUMNS)


def refine_history(rows: DataFrame) -> DataFrame:
    """Refine the whole raw store: newest file per (index, day), identical
    rows once, change since the previous calendar day, tier."""
    # Index and day tell the one file of a snapshot; its long name need not be shuffled.
    return refine_snapshots(snapshot_rows(rows, distinct=False).drop("source_file"))


def weight_delta_any_gap(rows: DataFrame) -> DataFrame:
    """Change against the series' last available day, bridging gaps."""
    df = prepare_snapshots(snapshot_rows(rows, distinct=False))
    w = series_window()
    return df.select(
        "index_code", "anomesdia", "ticker", "acao", "tipo", "part_pct",
        F.lag("anomesdia").over(w).alias("prev_anomesdia"),
        (F.col("part_pct") - F.lag("part_pct").over(w)).alias("diff_part_pct"))


def weekly_weight_change(refined: DataFrame, days: int = 7) -> DataFrame:
    """Change against the same series ``days`` calendar days earlier."""
    earlier = value_days_before("part_pct", days)
    return refined.select("index_code", "anomesdia", "ticker", "part_pct",
                          (F.col("part_pct") - earlier).alias("week_diff"))


def moving_average_weight(refined: DataFrame, window_days: int = 7) -> DataFrame:
    """Trailing mean over the last ``window_days`` calendar days of a series."""
    w = (Window.partitionBy(*SERIES).orderBy(F.unix_date("anomesdia"))
         .rangeBetween(-(window_days - 1), 0))
    return refined.select(
        "index_code", "anomesdia", "ticker", "part_pct",
        F.avg("part_pct").over(w).alias("ma_part_pct"),
        F.count("part_pct").over(w).alias("n_obs"))


def tier_transitions(refined: DataFrame) -> DataFrame:
    """Rows whose tier differs from the same series' tier on the previous
    calendar day (NULL is a tier of its own)."""
    w = series_window()
    prev_day = F.lag("anomesdia").over(w)
    df = refined.select(
        "index_code", "anomesdia", "ticker",
        F.when(F.date_diff("anomesdia", prev_day) == 1, F.lit(True)).alias("_has_prev"),
        F.lag("nivel_participacao").over(w).alias("prev_tier"),
        F.col("nivel_participacao").alias("tier"),
        F.lag("part_pct").over(w).alias("prev_part_pct"),
        "part_pct")
    return (df.where(F.col("_has_prev") & ~F.col("prev_tier").eqNullSafe(F.col("tier")))
            .drop("_has_prev"))
