"""Shared inputs of the named jobs."""

from pyspark.sql import DataFrame, SparkSession

from carteira.operators.refine import refine_history
from carteira.operators.snapshots import snapshot_rows
from carteira.sources.tables import read_table


def rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "constituent_rows")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "portfolio_pages")


def objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_objects")


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "arrival_events")


def prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "constituent_prices")


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_registry")


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of every partition's newest file."""
    return snapshot_rows(rows(spark, tables_dir))


def refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refined history of the whole raw store."""
    return refine_history(rows(spark, tables_dir))
