"""Differences, tiers and snapshot choice on hand-built raw rows."""

from datetime import date, datetime

from pyspark.sql import functions as F

from carteira.operators.refine import refine_history, weight_delta_any_gap
from carteira.schemas import CONSTITUENT_ROWS

D = date.fromisoformat


def raw(rows):
    """(index, day, code, tipo, part, file, hour) -> constituent rows."""
    out = []
    for idx, day, code, tipo, part, fname, hour in rows:
        d = D(day)
        out.append((f"s3://b/raw/{idx}/anomesdia={day}/{fname}.parquet",
                    datetime(d.year, d.month, d.day, hour), idx, d, code, f"CO {code}",
                    tipo, 1000, part))
    return out


HISTORY = raw([
    ("I1", "2024-02-28", "AAAA3", "ON", 5.2, "a", 6),
    ("I1", "2024-02-29", "AAAA3", "ON", 5.5, "b", 6),
    ("I1", "2024-03-01", "AAAA3", "ON", 5.1, "c", 6),
    ("I1", "2024-03-04", "AAAA3", "ON", 5.0, "d", 6),
    ("I1", "2024-02-28", "BBBB4", "PN", 0.1, "a", 6),
    ("I1", "2024-02-29", "BBBB4", "PN ED", 0.101, "b", 6),
    ("I1", "2024-03-01", "BBBB4", "PN", 1.0, "c", 6),
    ("I1", "2024-02-29", "CCCC3", "ON", 1.001, "b", 6),
    ("I1", "2024-03-01", "CCCC3", "ON", None, "c", 6),
    # an older rerun of 2024-03-01, hidden by file c
    ("I1", "2024-03-01", "AAAA3", "ON", 9.9, "old", 5),
    ("I1", "2024-03-01", "ZZZZ3", "ON", 1.0, "old", 5),
    # an identical copy of a row of the newest file
    ("I1", "2024-02-29", "AAAA3", "ON", 5.5, "b", 6),
])


def test_refine_history_cases(spark):
    df = refine_history(spark.createDataFrame(HISTORY, CONSTITUENT_ROWS))
    got = {(r.ticker, r.anomesdia.isoformat()): (
        None if r.diff_part_pct is None else round(r.diff_part_pct, 9), r.nivel_participacao)
        for r in df.collect()}
    assert got == {
        ("AAAA3", "2024-02-28"): (None, "grande"),
        ("AAAA3", "2024-02-29"): (0.3, "grande"),
        ("AAAA3", "2024-03-01"): (-0.4, "grande"),
        ("AAAA3", "2024-03-04"): (None, "grande"),
        ("BBBB4", "2024-02-28"): (None, "pequena"),
        ("BBBB4", "2024-02-29"): (None, "media"),
        ("BBBB4", "2024-03-01"): (None, "media"),
        ("CCCC3", "2024-02-29"): (None, "grande"),
        ("CCCC3", "2024-03-01"): (None, None),
    }
    assert df.count() == 9


def test_difference_is_not_rounded(spark):
    df = refine_history(spark.createDataFrame(HISTORY, CONSTITUENT_ROWS))
    d = df.where((F.col("ticker") == "AAAA3") & (F.col("anomesdia") == D("2024-02-29"))).first()
    assert d.diff_part_pct == 5.5 - 5.2


def test_tier_edges(spark):
    rows = raw([("I1", "2024-01-01", c, "ON", p, "a", 6) for c, p in
                [("N1", -1.0), ("Z0", 0.0), ("T1", 0.1), ("M1", 1.0), ("G1", 1.0000001),
                 ("NN", float("nan")), ("NU", None)]])
    df = refine_history(spark.createDataFrame(rows, CONSTITUENT_ROWS))
    got = {r.ticker: r.nivel_participacao for r in df.collect()}
    assert got == {"N1": "pequena", "Z0": "pequena", "T1": "pequena", "M1": "media",
                   "G1": "grande", "NN": "grande", "NU": None}


def test_nan_propagates_and_blank_ticker_stays(spark):
    rows = raw([("I1", "2024-01-01", "", "ON", 1.0, "a", 6),
                ("I1", "2024-01-02", "", "ON", float("nan"), "b", 6),
                ("I1", "2024-01-03", "", "ON", 2.0, "c", 6)])
    got = {r.anomesdia.day: r.diff_part_pct
           for r in refine_history(spark.createDataFrame(rows, CONSTITUENT_ROWS)).collect()}
    assert got[1] is None and got[2] != got[2] and got[3] != got[3]


def test_ties_go_to_the_smallest_path(spark):
    rows = raw([("I1", "2024-01-01", "A", "ON", 1.0, "b", 6),
                ("I1", "2024-01-01", "B", "ON", 2.0, "a", 6)])
    df = refine_history(spark.createDataFrame(rows, CONSTITUENT_ROWS))
    assert [r.ticker for r in df.collect()] == ["B"]


def test_any_gap_delta_bridges_gaps(spark):
    df = weight_delta_any_gap(spark.createDataFrame(HISTORY, CONSTITUENT_ROWS))
    got = {(r.ticker, r.anomesdia.isoformat()): (r.prev_anomesdia, r.diff_part_pct)
           for r in df.collect()}
    prev, diff = got[("AAAA3", "2024-03-04")]
    assert prev == D("2024-03-01") and round(diff, 9) == -0.1
    assert got[("BBBB4", "2024-03-01")] == (D("2024-02-28"), 1.0 - 0.1)


def test_union_without_previous_snapshot(spark):
    from carteira.operators.refine import union_snapshots
    cur = spark.createDataFrame(HISTORY[:2], CONSTITUENT_ROWS)
    assert union_snapshots(cur) is cur
    empty = cur.limit(0)
    assert union_snapshots(cur, empty).count() == 2
    assert union_snapshots(cur, cur).count() == 4
