"""Running a function over the texts of a DataFrame in Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from carteira.workspace import new_work_dir


def map_batches(rows: DataFrame, schema: str | T.StructType,
                work: Callable[[Iterator[dict[str, list]]], Iterator[dict[str, list]]]) -> DataFrame:
    """``work`` gets an iterator over one partition's batches, as column lists,
    and yields column dicts of ``schema``."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    arrow = to_arrow_schema(schema)

    def run(batches):
        for out in work(batch.to_pydict() for batch in batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)

    return rows.mapInArrow(run, schema)


def keep(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a fresh shared folder and read them back: later steps
    start from files that survive lost executors, with known sizes."""
    folder = new_work_dir(spark, purpose)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
