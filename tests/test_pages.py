"""The page walk, flattening, keep-first deduplication and the run report,
on pages built by hand."""

import json
from datetime import date, datetime

from carteira.operators.cleaning import parse_failures
from carteira.operators.pages import flatten_pages, leading_pages
from carteira.schemas import PORTFOLIO_PAGES


def body(*items, extra=""):
    return '{"page": {"pageNumber": 1}, "results": [' + ", ".join(items) + "]" + extra + "}"


def item(cod=None, asset="CO", typ="ON", qty='"1.000"', part='"1,5"', omit=()):
    fields = {"cod": None if cod is None else json.dumps(cod), "asset": json.dumps(asset),
              "type": json.dumps(typ), "theoricalQty": qty, "part": part}
    parts = [f'"{k}": {"null" if v is None else v}' for k, v in fields.items() if k not in omit]
    return "{" + ", ".join(parts) + "}"


def pages_df(spark, rows):
    ts = datetime(2024, 11, 24, 6, 0, 0)
    full = [(r, "IDX", date(2024, 11, 24), p, s, ts, b) for r, p, s, b in rows]
    return spark.createDataFrame(full, PORTFOLIO_PAGES)


def sample_pages(spark):
    return pages_df(spark, [
        ("r1", 1, 200, body(item("A"), item("B"))),
        ("r1", 2, 200, body(item(" A "), item(omit=("cod",)), item(""))),
        ("r1", 3, 500, None),
        ("r1", 4, 200, body(item("Z"))),
        ("r2", 1, 200, body()),
        ("r3", 1, 200, body(item("A"))),
        ("r3", 3, 200, body(item("B"))),
        ("r4", 1, 200, body(item("A", qty="12.0", part="1e2"))),
        ("r4", 1, 200, body(item("A", qty="12.0", part="1e2"))),  # a page landed twice
        ("r4", 2, 200, '{"results": [{"cod": "B"'),  # truncated body, made up for the test
        ("r5", 2, 200, body(item("A"))),
        ("r6", 1, 200, '{"page": {}}'),
    ])


def test_leading_pages(spark):
    got = {(r.run_id, r.page_number): (r.kept, r.reason, r.n_results)
           for r in leading_pages(sample_pages(spark)).collect()}
    assert got == {
        ("r1", 1): (True, "kept", 2), ("r1", 2): (True, "kept", 3),
        ("r1", 3): (False, "error_status", None), ("r1", 4): (False, "after_stop", 1),
        ("r2", 1): (False, "end", 0),
        ("r3", 1): (True, "kept", 1), ("r3", 3): (False, "after_stop", 1),
        ("r4", 1): (True, "kept", 1), ("r4", 2): (False, "unparseable", None),
        ("r5", 2): (False, "after_stop", 1),
        ("r6", 1): (False, "end", None),
    }


def test_flatten_renders_numbers_and_keeps_text(spark):
    flat = {(r.run_id, r.page_number, r.position): (r.cod, r.theoricalQty, r.part)
            for r in flatten_pages(sample_pages(spark)).collect()}
    assert flat[("r4", 1, 0)] == ("A", "12.0", "100.0")
    assert flat[("r1", 2, 0)] == (" A ", "1.000", "1,5")
    assert flat[("r1", 2, 1)][0] is None
    assert ("r1", 4, 0) not in flat and ("r3", 3, 0) not in flat


def test_parse_failures(spark):
    pages = pages_df(spark, [("r1", 1, 200, body(
        item("A", qty='"N/D"', part='"-"'), item("B", qty='"0"', part='"0,000"'),
        item("C", qty="null", part="null"), item("D", qty='"  "', part='"2,49%"')))])
    got = sorted(tuple(r) for r in parse_failures(flatten_pages(pages)).collect())
    assert got == [("r1", 1, 0, "part", "-"), ("r1", 1, 0, "theoricalQty", "N/D")]
