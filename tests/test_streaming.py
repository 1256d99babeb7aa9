"""Streaming jobs on small hand-landed files: out-of-order pages, late
older reruns, redeliveries and undecodable notifications, restarts."""

import json
from datetime import date, datetime
from carteira.operators.refine import refine_history
from carteira.schemas import CONSTITUENT_ROWS
from carteira.streaming.refine_stream import refine_on_arrival
from carteira.streaming.totals_stream import daily_totals_stream
from carteira.workspace import new_work_dir
from tests.helpers import rows_of


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def page(run, num, status, body, minute):
    return (run, "IDX", date(2024, 12, 2), num, status, datetime(2024, 12, 2, 6, minute), body)


def items(*codes):
    return json.dumps({"results": [{"cod": c, "asset": "CO", "type": "ON",
                                    "theoricalQty": "1.000", "part": "1,5"} for c in codes]})


def raw_row(fname, hour, code, part, day=1):
    return (f"s3://b/raw/IDX/anomesdia=2024-01-0{day}/{fname}.parquet",
            datetime(2024, 1, day, hour), "IDX", date(2024, 1, day), code, "CO", "ON", 10, part)


def test_newer_file_replaces_totals_and_late_older_file_does_not(spark):
    work = new_work_dir(spark, "totals-stream-test")
    landing, table, ckpt = f"{work}/landing", f"{work}/totals", f"{work}/ckpt"
    land(spark, [raw_row("a", 6, "A", 60.0), raw_row("a", 6, "B", 40.0),
                 raw_row("a", 6, "B", 40.0)], CONSTITUENT_ROWS, landing)
    land(spark, [raw_row("c", 8, "A", 50.0), raw_row("c", 8, "B", None),
                 raw_row("c", 8, "C", 0.0)], CONSTITUENT_ROWS, landing)
    daily_totals_stream(spark, landing, table, ckpt)
    # a rerun written before file c, landing after it: changes nothing
    land(spark, [raw_row("b", 7, "A", 99.0)], CONSTITUENT_ROWS, landing)
    land(spark, [raw_row("x", 6, "A", float("nan"), day=2)], CONSTITUENT_ROWS, landing)
    got = {r.anomesdia.day: (r.n_constituents, r.weight_sum, r.qty_sum, r.n_zero_weight)
           for r in daily_totals_stream(spark, landing, table, ckpt).collect()}
    assert got[1] == (3, 50.0, 30, 1)
    n, w, q, z = got[2]
    assert (n, q, z) == (1, 10, 0) and w != w


def test_refinement_reads_landed_rows_where_they_lie(spark):
    work = new_work_dir(spark, "refine-stream-test")
    landing = f"{work}/landing zone 100%41"   # a name that URLs escape
    rows = [[raw_row("b", 6, "A", 60.0, day=2), raw_row("b", 6, "A", 60.0, day=2)],
            [raw_row("a", 6, "A", 50.0)],                      # the day before lands later
            [raw_row("a2", 8, "A", 40.0)], [raw_row("old", 5, "A", 1.0)]]
    for landed in rows:
        land(spark, landed, CONSTITUENT_ROWS, landing)
        got = refine_on_arrival(spark, landing, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    history = refine_history(spark.createDataFrame(sum(rows, []), CONSTITUENT_ROWS))
    assert rows_of(got) == rows_of(history) and {r.diff_part_pct for r in got.collect()} == {None, 20.0}
    # Beside the refined table only the index of landed files is kept.
    index = spark.read.parquet(f"{work}/out/landed_files")
    assert set(index.columns) == {"anomesdia", "landed_file", "batch"} and index.count() == 4


def note(key):
    return json.dumps({"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": key}}}]})
