"""The raw store: which file is a day's snapshot, and what reruns left behind.

The raw store holds one Parquet file per collection run, in folders per
index and day.  A rerun adds a file; the newest file of a folder (greatest
modification time, ties to the smallest path) is that day's snapshot.
Identical rows inside a file (replayed loads) count once.

Choosing the snapshot never orders a folder's rows in one task: files are
summarised by aggregates and the winner per (index, day) is found in that
small file table.  Rows are then filtered by an anti-join with
the *superseded* files only.  Most partitions hold a single file, so the
superseded list is a few percent of the files (the reruns); adaptive
execution broadcasts it while it is small, and the raw rows are never
shuffled just to pick their file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carteira.functions.time import hours_after_day_start
from carteira.schemas import RAW_COLUMNS
from carteira.sources.listing import newest_first

PARTITION = ["index_code", "anomesdia"]


def file_catalog(rows: DataFrame) -> DataFrame:
    """One row per source file: partition, modification time, row count."""
    return rows.groupBy("index_code", "anomesdia", "source_file").agg(
        F.max("file_modified_at").alias("file_modified_at"),
        F.count("*").alias("n_rows"))


def newest_files(rows: DataFrame) -> DataFrame:
    """Per (index_code, anomesdia): the snapshot file, its time, n_files."""
    files = file_catalog(rows)
    agg = files.groupBy(*PARTITION).agg(
        newest_first("file_modified_at", "source_file").alias("w"),
        F.count("*").alias("n_files"))
    return agg.select(
        *PARTITION, F.col("w.name").alias("source_file"),
        F.timestamp_micros(-F.col("w.neg_us")).alias("file_modified_at"), "n_files")


def superseded_file_names(rows: DataFrame) -> DataFrame:
    """Files that are not their partition's newest (one row per file)."""
    newest = newest_first("file_modified_at", "source_file").over(Window.partitionBy(*PARTITION))
    return (file_catalog(rows).withColumn("_newest", newest["name"])
            .where(F.col("source_file") != F.col("_newest")).select("source_file"))


def snapshot_rows(rows: DataFrame, distinct: bool = True) -> DataFrame:
    """Rows of every partition's newest file; identical rows once."""
    snap = rows.join(superseded_file_names(rows), "source_file", "left_anti")
    return snap.dropDuplicates() if distinct else snap


def newest_snapshot_files(rows: DataFrame) -> DataFrame:
    """The chosen file of every partition with its distinct row count."""
    chosen = newest_files(rows)
    counts = snapshot_rows(rows).groupBy("source_file").agg(F.count("*").alias("n_rows"))
    return chosen.join(counts, "source_file", "left").select(
        *PARTITION, "source_file", "file_modified_at", "n_files",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def ranked_files(rows: DataFrame) -> DataFrame:
    """Every file ranked within its partition, newest first.

    The window runs over the file table (one row per file), not over rows.
    """
    w = Window.partitionBy(*PARTITION).orderBy(F.col("file_modified_at").desc(),
                                               F.col("source_file").asc())
    return (file_catalog(rows)
            .withColumn("file_rank", F.row_number().over(w))
            .withColumn("newest_file", F.first("source_file").over(w)))


def superseded_files(rows: DataFrame) -> DataFrame:
    """Files hidden by a newer file of the same index and day."""
    return ranked_files(rows).where(F.col("file_rank") > 1).select(
        *PARTITION, "source_file", "file_modified_at", "file_rank", "newest_file", "n_rows")


def rerun_differences(rows: DataFrame) -> DataFrame:
    """Code-by-code comparison of every superseded file with its newest file.

    change is 'removed' (only in the old file), 'added' (only in the
    newest) or 'changed' (acao, tipo, qtde_teorica or part_pct differ, NULL
    equal to NULL and NaN equal to NaN).
    """
    pairs = superseded_files(rows).select(*PARTITION, "source_file", "newest_file")
    # Few files take part; only their rows are made distinct.
    compared = pairs.select(F.explode(F.array("source_file", "newest_file")).alias("source_file")).distinct()
    distinct_rows = rows.select("source_file", "codigo", "acao", "tipo", "qtde_teorica",
                                "part_pct").join(compared, "source_file", "left_semi").dropDuplicates()
    old = distinct_rows.join(pairs.select("source_file"), "source_file", "left_semi").select(
        "source_file", "codigo", *[F.col(c).alias(f"old_{c}") for c in
                                   ("acao", "tipo", "qtde_teorica", "part_pct")])
    new = (pairs.select("source_file", "newest_file")
           .join(distinct_rows.withColumnRenamed("source_file", "newest_file"), "newest_file")
           .select("source_file", "codigo", *[F.col(c).alias(f"new_{c}") for c in
                                              ("acao", "tipo", "qtde_teorica", "part_pct")]))
    both = old.join(new, ["source_file", "codigo"], "full_outer")
    differs = None
    for c in ("acao", "tipo", "qtde_teorica", "part_pct"):
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    in_old = F.col("old_acao").isNotNull()
    in_new = F.col("new_acao").isNotNull()
    change = (F.when(in_old & ~in_new, F.lit("removed"))
              .when(~in_old & in_new, F.lit("added"))
              .when(differs, F.lit("changed")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .join(pairs, "source_file")
            .select(*PARTITION, "source_file", "newest_file", "codigo", "change",
                    F.col("old_part_pct"), F.col("new_part_pct")))


def file_arrival_lag(rows: DataFrame) -> DataFrame:
    """Hours from each file's snapshot day (00:00 UTC) to its write time."""
    files = file_catalog(rows)
    chosen = newest_files(rows).select("source_file", F.lit(True).alias("is_newest"))
    return files.join(chosen, "source_file", "left").select(
        "source_file", *PARTITION, "file_modified_at",
        hours_after_day_start("file_modified_at", "anomesdia").alias("lag_hours"),
        F.coalesce("is_newest", F.lit(False)).alias("is_newest"))


def duplicate_raw_rows(rows: DataFrame) -> DataFrame:
    """Rows occurring more than once, identical in every column.

    Almost all rows occur once, so counting starts from a hash of each row; whole rows
    are compared only where a hash repeats.
    """
    hashed = rows.select(*RAW_COLUMNS, F.xxhash64(*RAW_COLUMNS).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("_hash")
    return (hashed.join(repeated, "_hash", "left_semi")
            .groupBy(*RAW_COLUMNS).agg(F.count("*").alias("n_occurrences"))
            .where(F.col("n_occurrences") > 1))


def snapshot_quality_flags(rows: DataFrame) -> DataFrame:
    """Per partition, traces of collection failures in the chosen file."""
    chosen = newest_files(rows)
    snap = snapshot_rows(rows, distinct=False)
    per_row = snap.groupBy(*RAW_COLUMNS).agg(F.count("*").alias("_copies"))
    p = F.col("part_pct")
    flags = per_row.groupBy(*PARTITION).agg(
        F.count(F.when(F.col("codigo") == "", 1)).alias("n_blank_code"),
        F.count(F.when(F.col("codigo").rlike(r"\p{Ll}"), 1)).alias("n_lower_code"),
        F.count(F.when(p == 0.0, 1)).alias("n_zero_weight"),
        F.count(F.when(p.isNull(), 1)).alias("n_null_weight"),
        F.count(F.when(F.isnan(p), 1)).alias("n_nan_weight"),
        F.count(F.when(F.col("qtde_teorica") == 0, 1)).alias("n_zero_qty"),
        (F.sum("_copies") - F.count("*")).alias("n_repeated_rows"),
    )
    return flags.join(chosen.select(*PARTITION, "n_files"), PARTITION).select(
        *PARTITION, "n_blank_code", "n_lower_code", "n_zero_weight", "n_null_weight",
        "n_nan_weight", "n_zero_qty", "n_repeated_rows", "n_files")


def quarantine_reason(codigo="codigo", part="part_pct", qty="qtde_teorica"):
    """The first collection-failure trace of a row, NULL for a clean row."""
    p = F.col(part)
    return (F.when(F.col(codigo) == "", F.lit("blank_code"))
            .when(p.isNull(), F.lit("null_weight"))
            .when(F.isnan(p), F.lit("nan_weight"))
            .when(p == 0.0, F.lit("zero_weight"))
            .when((p < 0.0) | (p > 100.0), F.lit("weight_out_of_range"))
            .when(F.col(qty) <= 0, F.lit("zero_qty")))


def split_quarantine(rows: DataFrame) -> DataFrame:
    """Distinct raw rows with their quarantine ``reason`` (NULL = clean)."""
    return rows.dropDuplicates().withColumn("reason", quarantine_reason())
