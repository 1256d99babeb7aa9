"""Reading the project's tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from carteira.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, no footer merge)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
