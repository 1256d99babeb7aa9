"""Index membership over calendar days: entries, exits, streaks and gaps.

Day-to-day comparisons read the snapshots once.  A code has at most one row
per index and calendar day, so the rows of one (index, code) are few, and its
row of the day before is the one that precedes it.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.time import month_start
from carteira.operators.snapshots import PARTITION


def _with_day_before(snap: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of codes that the index also held on the previous calendar day,
    with that day's values of ``cols`` prefixed prev_."""
    series = Window.partitionBy("index_code", "codigo").orderBy("anomesdia")
    return (snap.select(*PARTITION, "codigo", *cols, F.lag("anomesdia").over(series).alias("_before"),
                        *[F.lag(c).over(series).alias(f"prev_{c}") for c in cols])
            .where(F.date_diff("anomesdia", "_before") == 1).drop("_before"))


def membership_changes(snap: DataFrame) -> DataFrame:
    """Codes that entered or exited an index from D-1 to D."""
    # Every row counts twice: on its own day and as the next day's past.
    sides = F.explode(F.array(F.struct(F.col("anomesdia").alias("day"), F.lit(1).alias("now")),
                              F.struct(F.date_add("anomesdia", 1).alias("day"), F.lit(0).alias("now"))))
    seen = (snap.select("index_code", "codigo", "part_pct", sides.alias("s"))
            .groupBy("index_code", F.col("s.day").alias("anomesdia"), "codigo")
            .agg(F.max("s.now").alias("now"), F.min("s.now").alias("past"), F.first("part_pct").alias("part_pct")))
    day = Window.partitionBy(*PARTITION)
    both = (F.max("now").over(day) == 1) & (F.min("past").over(day) == 0)
    return (seen.withColumn("_both", both).where(F.col("_both") & (F.col("now") == F.col("past")))
            .select(*PARTITION, "codigo",
                    F.when(F.col("now") == 1, F.lit("entered")).otherwise(F.lit("exited")).alias("change"),
                    "part_pct"))


def quantity_rebalances(snap: DataFrame) -> DataFrame:
    """Codes whose theoretical quantity changed from D-1 to D."""
    joined = _with_day_before(snap, ["qtde_teorica"]).withColumnRenamed("qtde_teorica", "qtde")
    return (joined.where(F.col("qtde") != F.col("prev_qtde_teorica"))
            .select(*PARTITION, "codigo", F.col("prev_qtde_teorica").alias("prev_qtde"), "qtde",
                    F.when(F.col("prev_qtde_teorica") != 0,
                           F.col("qtde").cast("double") / F.col("prev_qtde_teorica"))
                    .alias("ratio")))


def rebalance_calendar(snap: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Index-days on which at least ``min_share`` of the constituents present
    on both D-1 and D changed theoretical quantity: the index's rebalances."""
    per_day = _with_day_before(snap, ["qtde_teorica"]).groupBy(*PARTITION).agg(
        F.count("*").alias("n_common"),
        F.count(F.when(F.col("qtde_teorica") != F.col("prev_qtde_teorica"), 1)).alias("n_changed"))
    share = F.col("n_changed") / F.col("n_common")
    return (per_day.withColumn("changed_share", share)
            .where(F.col("changed_share") >= min_share)
            .select(*PARTITION, "n_common", "n_changed", "changed_share"))


def series_breaks(snap: DataFrame) -> DataFrame:
    """Codes whose company name or share type changed from D-1 to D."""
    joined = _with_day_before(snap, ["acao", "tipo"])
    acao_changed = F.col("acao") != F.col("prev_acao")
    tipo_changed = F.col("tipo") != F.col("prev_tipo")
    changed = (F.when(acao_changed & tipo_changed, F.lit("both"))
               .when(acao_changed, F.lit("acao")).when(tipo_changed, F.lit("tipo")))
    return (joined.withColumn("changed", changed).where(F.col("changed").isNotNull())
            .select(*PARTITION, "codigo", "prev_acao", "acao", "prev_tipo", "tipo", "changed"))


def _islands(days: DataFrame, keys: list[str]) -> DataFrame:
    """Maximal runs of consecutive days per key (gaps-and-islands).

    Within a key, day number minus row number is constant along a run.  The
    window holds one row per key and day, so its size is bounded by the
    calendar, not by the data volume.
    """
    w = Window.partitionBy(*keys).orderBy("anomesdia")
    grouped = days.withColumn("_grp", F.unix_date("anomesdia") - F.row_number().over(w))
    return grouped.groupBy(*keys, "_grp").agg(
        F.min("anomesdia").alias("start"), F.max("anomesdia").alias("end"),
        F.count("*").cast("int").alias("n_days")).drop("_grp")


def membership_streaks(rows: DataFrame) -> DataFrame:
    """Unbroken runs of calendar days on which a code is in an index."""
    presence = rows.select("index_code", "codigo", "anomesdia").distinct()
    return _islands(presence, ["index_code", "codigo"]).select(
        "index_code", "codigo", F.col("start").alias("streak_start"),
        F.col("end").alias("streak_end"), "n_days")


def snapshot_gaps(rows: DataFrame) -> DataFrame:
    """Runs of days without any snapshot between an index's first and last."""
    days = rows.select(*PARTITION).distinct()
    w = Window.partitionBy("index_code").orderBy("anomesdia")
    nxt = days.withColumn("_next", F.lead("anomesdia").over(w))
    gaps = nxt.where(F.date_diff("_next", "anomesdia") > 1)
    return gaps.select("index_code", F.date_add("anomesdia", 1).alias("gap_start"),
                       F.date_sub("_next", 1).alias("gap_end"),
                       (F.date_diff("_next", "anomesdia") - 1).cast("int").alias("n_days"))


def expected_days(registry: DataFrame, first: date, last: date) -> DataFrame:
    """(index_code, anomesdia): the days from ``first`` to ``last`` on which each
    registered index is tracked."""
    lo = F.greatest(F.col("listed_since"), F.lit(first))
    hi = F.least(F.coalesce(F.col("delisted_on"), F.lit(last)), F.lit(last))
    return registry.where(lo <= hi).select("index_code", F.explode(F.sequence(lo, hi)).alias("anomesdia"))


def missing_runs(registry: DataFrame, rows: DataFrame) -> DataFrame:
    """Expected (index_code, day) of the registry that the raw store lacks.

    The span of the store (two dates) is computed first and passed as
    literals; each registered index expands only over its own listed days.
    """
    first, last = rows.agg(F.min("anomesdia"), F.max("anomesdia")).first()
    if first is None:
        return registry.where(F.lit(False)).select(
            "index_code", F.lit(None).cast("date").alias("anomesdia"))
    present = rows.select(*PARTITION).distinct()
    return expected_days(registry, first, last).join(present, PARTITION, "left_anti")


def index_turnover_monthly(snap: DataFrame, changes: DataFrame) -> DataFrame:
    """Per index and month: snapshot days, distinct codes, entries, exits."""
    base = snap.withColumn("month_start", month_start("anomesdia")).groupBy(
        "index_code", "month_start").agg(
        F.count_distinct("anomesdia").alias("n_days"),
        F.count_distinct("codigo").alias("n_codes"))
    moves = changes.withColumn("month_start", month_start("anomesdia")).groupBy(
        "index_code", "month_start").agg(
        F.count(F.when(F.col("change") == "entered", 1)).alias("n_entered"),
        F.count(F.when(F.col("change") == "exited", 1)).alias("n_exited"))
    return base.join(moves, ["index_code", "month_start"], "left").select(
        "index_code", "month_start", "n_days", "n_codes",
        F.coalesce("n_entered", F.lit(0)).alias("n_entered"),
        F.coalesce("n_exited", F.lit(0)).alias("n_exited"))


def registry_coverage(registry: DataFrame, rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Registered versus seen indexes, with the store's first and last day."""
    reg = registry.select("index_code", F.lit(True).alias("registered")).distinct()
    store = rows.groupBy("index_code").agg(
        F.min("anomesdia").alias("first_day"), F.max("anomesdia").alias("last_day")
    ).withColumn("in_store", F.lit(True))
    landing = pages.select("index_code").distinct().withColumn("in_landing", F.lit(True))
    out = reg.join(store, "index_code", "full_outer").join(landing, "index_code", "full_outer")
    return out.select(
        "index_code",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("registered", "in_store", "in_landing")],
        "first_day", "last_day")


def constituent_versions(refined: DataFrame) -> DataFrame:
    """Periods in which a constituent's name, type and quantity stayed the same.

    Successive means successive snapshot days of the index: days without a
    snapshot end nothing, an absence or a change does.  ``valid_to`` is NULL
    for versions that hold on the index's last snapshot day.
    """
    values = ["acao", "tipo", "n_acoes_teoricas"]
    by_index = Window.partitionBy("index_code")
    days = (refined.select("index_code", "anomesdia").distinct()
            .withColumn("day_no", F.row_number().over(by_index.orderBy("anomesdia")))
            .withColumn("last_no", F.count("*").over(by_index)))
    series = Window.partitionBy("index_code", "ticker").orderBy("day_no")
    same = F.lag("day_no").over(series) == F.col("day_no") - 1
    for name in values:
        same = same & F.lag(name).over(series).eqNullSafe(F.col(name))
    rows = (refined.select("index_code", "anomesdia", "ticker", *values).join(days, ["index_code", "anomesdia"])
            .withColumn("starts", (~F.coalesce(same, F.lit(False))).cast("int"))
            .withColumn("version", F.sum("starts").over(series)))
    return (rows.groupBy("index_code", "ticker", "version", *values)
            .agg(F.min("anomesdia").alias("valid_from"), F.max("anomesdia").alias("last_day"),
                 F.max(F.col("day_no") == F.col("last_no")).alias("current"))
            .select("index_code", "ticker", *values, "valid_from",
                    F.when(~F.col("current"), F.col("last_day")).alias("valid_to")))
