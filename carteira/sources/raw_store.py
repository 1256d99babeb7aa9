"""The raw store as files: reading it and listing it with Spark's file sources.

The raw store is Parquet under ``<root>/index_code=<I>/anomesdia=<D>/``
(the layout :func:`carteira.sinks.parquet.append_raw` writes).  These
readers turn it into the row and listing shapes the jobs take, so every job
runs unchanged on a live store:

* rows carry the file they came from and its modification time, taken from
  Spark's hidden ``_metadata`` column (no listing on the driver);
* the listing is Spark's ``binaryFile`` source without the content column,
  i.e. a distributed file listing.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carteira.schemas import RAW_COLUMNS
from carteira.sources.listing import newest_first

RAW_FILE = T.StructType([
    T.StructField("codigo", T.StringType()),
    T.StructField("acao", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("qtde_teorica", T.LongType()),
    T.StructField("part_pct", T.DoubleType()),
    T.StructField("index_code", T.StringType()),
    T.StructField("anomesdia", T.DateType()),
])


def read_raw_store(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Rows of the raw store (or of exactly the named files below it), in
    the raw-row shape: source_file, file_modified_at, index_code, anomesdia,
    codigo, acao, tipo, qtde_teorica, part_pct.

    Partition values come from the folder names, read with declared types
    (``basePath`` keeps them when single files are named).
    """
    reader = spark.read.schema(RAW_FILE).option("basePath", root)
    df = reader.parquet(*(paths or [root]))
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
        *[c for c in RAW_COLUMNS if c not in ("source_file", "file_modified_at")])


def newest_file(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest data file of one folder (ties to the smallest), None if
    there is none; no other folder is listed."""
    try:
        files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
                 .select("path", "modificationTime"))
    except AnalysisException as error:  # no folder for that day
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return files.agg(newest_first("modificationTime", "path")["name"]).first()[0]


def list_objects(spark: SparkSession, root: str, bucket: str = "") -> DataFrame:
    """Every file below ``root`` as a listing (object_key relative to
    ``root``'s parent, bucket, size_bytes, last_modified, etag NULL)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).drop("content"))
    parent = root.rstrip("/").rsplit("/", 1)[0] + "/"
    key = F.regexp_replace(F.col("path"), r"^[a-z]+:(//)?", "")
    prefix = F.regexp_replace(F.lit(parent), r"^[a-z]+:(//)?", "")
    return files.select(
        F.substring(key, F.length(prefix) + 1, 1 << 30).alias("object_key"),
        F.lit(bucket).alias("bucket"), F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
        F.lit(None).cast("string").alias("etag"))
