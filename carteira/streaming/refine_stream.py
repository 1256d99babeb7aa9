"""Refine raw files as they land, converging to the full refinement.

The stream carries only file names and the days each file holds.  The days a
micro-batch touches, and the day after each, are recomputed from the landed files
of those days and the day before them, and written over their day partitions of
the refined table.  A late file for day D therefore also refreshes D+1, and a newer
file of a partition replaces the older one: after all files have landed the table
equals the refinement of the whole history, in any arrival order and across
restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.functions.time import on_days
from carteira.operators.refine import refine_history
from carteira.schemas import CONSTITUENT_ROWS, REFINED, REFINED_COLUMNS
from carteira.sinks.parquet import replace_days
from carteira.streaming.runner import landed_files, landed_on, landed_stream, note_files, run_available


def refine_batch(batch: DataFrame, batch_id: int, index: str, refined: str) -> None:
    """foreachBatch body: note the batch's files, recompute the days they hold and
    the day after each, overwrite their partitions."""
    touched = note_files(batch, batch_id, index)
    after = touched.select(F.date_add("anomesdia", 1).alias("anomesdia"))
    before = touched.select(F.date_sub("anomesdia", 1).alias("anomesdia"))
    recompute = touched.select("anomesdia").unionByName(after)
    rows = landed_on(touched, index, CONSTITUENT_ROWS, recompute.unionByName(before))
    replace_days(on_days(refine_history(rows), recompute), refined)


def refine_on_arrival(spark: SparkSession, landing: str, work: str, checkpoint: str,
                      max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Run the incremental refinement over everything landed in ``landing``
    (raw rows as Parquet files, which stay there) and return the refined table."""
    index, refined = f"{work}/landed_files", f"{work}/refined"
    stream = landed_files(landed_stream(spark, landing, CONSTITUENT_ROWS, max_files_per_trigger), "anomesdia")
    run_available(stream.writeStream.foreachBatch(
        lambda df, bid: refine_batch(df, bid, index, refined)), checkpoint)
    return read_refined(spark, refined)


def read_refined(spark: SparkSession, refined: str) -> DataFrame:
    return (spark.read.schema(REFINED).option("basePath", refined).parquet(refined)
            .select(*REFINED_COLUMNS))
