"""The raw store's object listing: data files and the newest file per folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.functions.paths import folder_of


def parquet_objects(objects: DataFrame) -> DataFrame:
    """Data files only: keys ending exactly in '.parquet', with their folder.

    Markers (``_SUCCESS``), checksums (``.crc``), temporary uploads
    (``.parquet.tmp``) and manifests are ignored.
    """
    return (objects.where(F.col("object_key").endswith(".parquet"))
            .withColumn("folder", folder_of("object_key")))


def newest_first(ts: str, name: str):
    """Aggregate picking the newest (ts, name), ties to the smallest name.

    ``min`` over (-micros, name) is a plain aggregate, so it combines
    map-side and a hot folder never gathers its rows in one task.
    """
    return F.min(F.struct((-F.unix_micros(F.col(ts))).alias("neg_us"), F.col(name).alias("name")))


def latest_file_per_partition(objects: DataFrame) -> DataFrame:
    """Per folder: the newest '.parquet' key, its time and the file count."""
    files = parquet_objects(objects)
    agg = files.groupBy("folder").agg(
        newest_first("last_modified", "object_key").alias("w"),
        F.count("*").alias("n_files"),
    )
    return agg.select(
        "folder",
        F.col("w.name").alias("latest_key"),
        F.timestamp_micros(-F.col("w.neg_us")).alias("last_modified"),
        "n_files",
    )


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list many folders in a few tasks per core.

    By default each folder, up to 10,000, is listed by a task of its own, which costs
    far more than the listing.  A number that the session has set itself is kept.
    """
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, str(max(64, 4 * spark.sparkContext.defaultParallelism)))
