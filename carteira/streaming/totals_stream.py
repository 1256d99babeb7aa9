"""Per-index daily totals kept current as raw files stream in.

Every micro-batch recomputes the days its files hold from all files landed for
them and writes them over their partitions of the
totals table.  A newer file of an index and day thereby replaces the totals of
the older one, in any order of arrival, and an older one changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carteira.operators.metrics import daily_index_totals
from carteira.operators.snapshots import snapshot_rows
from carteira.schemas import CONSTITUENT_ROWS
from carteira.sinks.parquet import replace_days
from carteira.streaming.runner import landed_files, landed_on, landed_stream, note_files, run_available

TOTALS = T.StructType([
    T.StructField("index_code", T.StringType()),
    T.StructField("anomesdia", T.DateType()),
    T.StructField("n_constituents", T.LongType()),
    T.StructField("weight_sum", T.DoubleType()),
    T.StructField("qty_sum", T.LongType()),
    T.StructField("n_zero_weight", T.LongType()),
])


def update_totals(batch: DataFrame, batch_id: int, index: str, table: str) -> None:
    """foreachBatch body: note the batch's files, recompute the days they hold."""
    touched = note_files(batch, batch_id, index)
    rows = landed_on(touched, index, CONSTITUENT_ROWS, touched)
    replace_days(daily_index_totals(snapshot_rows(rows)), table)


def daily_totals_stream(spark: SparkSession, landing: str, work: str, checkpoint: str,
                        max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Keep daily totals over everything landed in ``landing`` (raw rows as
    Parquet files, which stay there); returns the totals table, which lies below ``work``."""
    index, table = f"{work}/landed_files", f"{work}/totals"
    stream = landed_files(landed_stream(spark, landing, CONSTITUENT_ROWS, max_files_per_trigger), "anomesdia")
    run_available(stream.writeStream.foreachBatch(
        lambda df, bid: update_totals(df, bid, index, table)), checkpoint)
    return spark.read.schema(TOTALS).option("basePath", table).parquet(table).select(
        *[f.name for f in TOTALS.fields])
