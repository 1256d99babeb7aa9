"""Weights from prices, worked out by hand."""

from datetime import date

from carteira.operators.performance import index_levels, index_risk_contributions
from carteira.schemas import CONSTITUENT_PRICES

MON, TUE, WED = date(2024, 3, 4), date(2024, 3, 5), date(2024, 3, 6)
HOLDINGS = "index_code string, anomesdia date, ticker string, n_acoes_teoricas long, part_pct double"


def prices(spark):
    return spark.createDataFrame(
        [(1, "IDX", "A", MON, 1.0), (2, "IDX", "B", MON, 10.0), (3, "IDX", "B", MON, 3.0),   # a correction
         (4, "IDX", "A", TUE, None), (5, "IDX", "B", WED, 1.0), (6, "OTHER", "C", MON, 7.0)], CONSTITUENT_PRICES)


def traded(spark):
    """A doubles and B halves on Tuesday; on Wednesday A falls back, C enters."""
    closes = {("A", MON): 1.0, ("B", MON): 2.0, ("A", TUE): 2.0, ("B", TUE): 1.0, ("A", WED): 1.0, ("C", WED): 9.0}
    published = [(i, "IDX", code, day, close) for i, ((code, day), close) in enumerate(closes.items())]
    held = [("IDX", day, code, quantity, 50.0) for day in (MON, TUE, WED)
            for code, quantity in (("A", 30), ("B", 10), ("C", 5)) if code != "C" or day == WED]
    held.append(("IDX", date(2024, 3, 9), "A", 30, 50.0))   # a Saturday: no price, no trading day
    return spark.createDataFrame(held, HOLDINGS), spark.createDataFrame(published, CONSTITUENT_PRICES)


def test_levels_follow_constituents_held_on_both_days(spark):
    got = {r.anomesdia: (round(r.level, 9), r.n_matched) for r in index_levels(*traded(spark)).collect()}
    assert got == {MON: (100.0, 0), TUE: (140.0, 2), WED: (80.0, 2)}
    held, published = traded(spark)
    dearer = published.withColumn("close_price", published.close_price * 8)
    assert got == {r.anomesdia: (round(r.level, 9), r.n_matched) for r in index_levels(held, dearer).collect()}


def test_risk_shares_add_up_to_the_whole(spark):
    got = {r.ticker: r for r in index_risk_contributions(*traded(spark)).collect()}
    assert set(got) == {"A", "B"} and got["A"].n_days == 2
    assert abs(sum(r.risk_share for r in got.values()) - 1) < 1e-12
    assert abs(sum(r.mean_contribution for r in got.values()) - (0.4 - 3 / 7) / 2) < 1e-12
