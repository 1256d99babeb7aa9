"""Notifications, path days, listings and previous-day pairing."""

import json
from datetime import datetime
from carteira.schemas import ARRIVAL_EVENTS, RAW_OBJECTS
from carteira.sources.listing import latest_file_per_partition


def note(*keys, bucket="bkt"):
    return json.dumps({"Records": [{"s3": {"bucket": {"name": bucket}, "object": {"key": k}}}
                                   for k in keys]})


def events(spark, payloads):
    ts = datetime(2024, 3, 1, 7, 0)
    return spark.createDataFrame([(i, ts, p) for i, p in enumerate(payloads)], ARRIVAL_EVENTS)


PAYLOADS = [
    note("raw/I1/anomesdia%3D2024-03-01/a+b.parquet"),
    note("raw/a.parquet"),
    note("raw/I1/anomesdia=2024-02-30/a.parquet"),
    note("raw/I1/anomesdia=2024-03-01/x.parquet", "raw/I1/anomesdia=2024-03-01/y.parquet"),
    '{"test": "no records"}',                # made up for the test: a test message
    '{"Records": [{"s3": {"bucket": {"na',   # made up for the test: a truncated delivery
    note("raw/I1/anomesdia=2024-03-01/bad%zz.parquet"),
    '{"Records": []}',
]


def listing(spark, rows):
    return spark.createDataFrame(
        [(k, "bkt", 10, datetime(2024, 3, 1, h), "e") for k, h in rows], RAW_OBJECTS)


def test_latest_file_ignores_markers_and_breaks_ties(spark):
    objs = listing(spark, [("raw/I1/anomesdia=2024-02-29/a.parquet", 3),
                           ("raw/I1/anomesdia=2024-02-29/b.parquet", 4),
                           ("raw/I1/anomesdia=2024-02-29/_SUCCESS", 5),
                           ("raw/I1/anomesdia=2024-02-29/c.parquet.tmp", 6),
                           ("raw/I2/anomesdia=2024-02-29/z.parquet", 4),
                           ("raw/I2/anomesdia=2024-02-29/y.parquet", 4)])
    got = {r.folder: (r.latest_key, r.n_files) for r in latest_file_per_partition(objs).collect()}
    assert got == {"raw/I1/anomesdia=2024-02-29": ("raw/I1/anomesdia=2024-02-29/b.parquet", 2),
                   "raw/I2/anomesdia=2024-02-29": ("raw/I2/anomesdia=2024-02-29/y.parquet", 2)}
