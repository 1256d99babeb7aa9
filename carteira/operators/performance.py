"""Index performance from theoretical quantities and closing prices.

An index trades on the snapshot days for which its provider published a usable
price.  A constituent is matched on a trading day if it has a value (quantity times
price) there and on the index's trading day before; only matched constituents move
the index, so entries and exits do not.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.operators.pricing import usable_prices, with_prices
from carteira.operators.snapshots import PARTITION


def trading_days(refined: DataFrame, prices: DataFrame) -> DataFrame:
    """(index_code, anomesdia, day_number): an index's trading days, from 1."""
    priced = usable_prices(prices).select("index_code", F.col("price_day").alias("anomesdia")).distinct()
    number = F.row_number().over(Window.partitionBy("index_code").orderBy("anomesdia"))
    return (refined.select(*PARTITION).distinct().join(priced, PARTITION, "left_semi")
            .withColumn("day_number", number))


def valued_constituents(refined: DataFrame, prices: DataFrame, days: DataFrame) -> DataFrame:
    """(index_code, anomesdia, ticker, value, previous_value) of the matched
    constituents of every trading day in ``days``."""
    held = refined.select(*PARTITION, "ticker", "n_acoes_teoricas").join(days, PARTITION)
    priced = with_prices(held, prices, {"close_price": 0})
    series = Window.partitionBy("index_code", "ticker").orderBy("anomesdia")
    value = F.when(F.col("n_acoes_teoricas") > 0, F.col("n_acoes_teoricas") * F.col("close_price"))
    follows = F.lag("day_number").over(series) == F.col("day_number") - 1
    return (priced.withColumn("value", value)
            .withColumn("previous_value", F.when(follows, F.lag("value").over(series)))
            .where("value is not null and previous_value is not null")
            .select(*PARTITION, "ticker", "value", "previous_value"))


def index_levels(refined: DataFrame, prices: DataFrame) -> DataFrame:
    """Level of every index on its trading days, 100 on the first, and how many
    constituents moved it.  Without matched constituents a level stays."""
    days = trading_days(refined, prices)
    moves = valued_constituents(refined, prices, days).groupBy(*PARTITION).agg(
        (F.sum("value") / F.sum("previous_value")).alias("growth"), F.count("*").alias("n_matched"))
    # The product of all growth so far, as a sum of logarithms.
    so_far = Window.partitionBy("index_code").orderBy("anomesdia").rowsBetween(Window.unboundedPreceding, 0)
    level = 100 * F.exp(F.sum(F.coalesce(F.ln("growth"), F.lit(0.0))).over(so_far))
    return days.join(moves, PARTITION, "left").select(
        *PARTITION, level.alias("level"), F.coalesce("n_matched", F.lit(0)).alias("n_matched"))


def index_risk_contributions(refined: DataFrame, prices: DataFrame) -> DataFrame:
    """What each constituent contributes to its index's mean return and to the
    variance of its returns.

    A constituent contributes 0 on days on which it is not matched.  The risk share
    is NULL if the returns do not vary.
    """
    days = trading_days(refined, prices)
    matched = valued_constituents(refined, prices, days)
    totals = matched.groupBy(*PARTITION).agg(
        F.sum("previous_value").alias("_before"), F.sum("value").alias("_after"))
    every = Window.partitionBy("index_code")
    daily_return = F.coalesce(F.col("_after") / F.col("_before") - 1, F.lit(0.0))
    # One row per index and trading day after the first.
    returns = (days.where("day_number > 1").join(totals, PARTITION, "left")
               .withColumn("_return", daily_return)
               .withColumn("_off_mean", F.col("_return") - F.avg("_return").over(every))
               .select(*PARTITION, "_before", "_off_mean", F.count("*").over(every).alias("_days"),
                       (F.min("_return").over(every) < F.max("_return").over(every)).alias("_varies"),
                       F.sum(F.col("_off_mean") * F.col("_off_mean")).over(every).alias("_squares")))
    share: Column = (F.col("value") - F.col("previous_value")) / F.col("_before")
    return (matched.join(returns, PARTITION).withColumn("_share", share)
            .groupBy("index_code", "ticker").agg(
                F.count("*").alias("n_days"),
                (F.sum("_share") / F.first("_days")).alias("mean_contribution"),
                F.when(F.first("_varies"), F.sum(F.col("_share") * F.col("_off_mean")) / F.first("_squares"))
                .alias("risk_share")))
