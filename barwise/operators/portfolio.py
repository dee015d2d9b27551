"""Choosing between configurations and trading many series from one account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import SERIES, TS, finite_or_null
from barwise.sources.configs import BASELINE_CONFIG

MOST_POSITIONS, POSITION_SHARE = 5, 0.10


def _pnl() -> Column:
    """P&L with null and infinite moves as 0."""
    return F.coalesce(finite_or_null("pnl_pct"), F.lit(0.0))


def picked_trades(ledger: DataFrame, most: int = MOST_POSITIONS) -> DataFrame:
    """The trades a configuration takes each week, over all series: at most ``most``, by consensus and confidence."""
    order = Window.partitionBy("config_id", TS).orderBy("consensus_level", F.round("avg_confidence", 9).desc(), SERIES)
    return ledger.where("should_trade").withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def portfolio_equity(ledger: DataFrame, taken: DataFrame) -> DataFrame:
    """Equity of one account per configuration, starting at 1, over every week of its ledger."""
    weeks = ledger.groupBy("config_id", TS).agg(F.count_if("should_trade").alias("n_candidates"))
    returns = taken.groupBy("config_id", TS).agg(
        F.count(F.lit(1)).alias("n_taken"), (POSITION_SHARE * F.sum(_pnl())).alias("return_pct"))
    run = Window.partitionBy("config_id").orderBy(TS).rowsBetween(Window.unboundedPreceding, 0)
    df = weeks.join(returns, ["config_id", TS], "left").na.fill(0, subset=["n_taken", "return_pct"])
    df = df.withColumn("equity", F.product(1 + F.col("return_pct") / 100).over(run))
    return df.withColumn("peak_equity", F.greatest(F.lit(1.0), F.max("equity").over(run)))


def yearly_results(ledger: DataFrame) -> DataFrame:
    """Per configuration, series and year: summed P&L, trades and right ones; needs ``year``."""
    trade = F.col("should_trade")
    return ledger.groupBy("config_id", SERIES, "year").agg(
        F.round(F.coalesce(F.sum(F.when(trade, _pnl())), F.lit(0.0)), 6).alias("result"),
        F.count_if(trade).alias("trades"), F.count_if(trade & F.col("correct")).alias("right"))


def chosen_configs(results: DataFrame) -> DataFrame:
    """How the best configuration of one year did in the next, per series, against the baseline and the best one."""
    first = F.min_by(F.struct("config_id", "result"), F.struct(-F.col("result"), "config_id"))
    before = results.groupBy(SERIES, (F.col("year") + 1).alias("year")).agg(first.alias("past"), F.sum("trades").alias("__traded"))
    df = results.join(before.where("__traded > 0").select(SERIES, "year", "past"), [SERIES, "year"])
    own = F.col("config_id") == F.col("past.config_id")
    df = df.withColumn("__own", F.max(F.when(own, F.col("result"))).over(Window.partitionBy(SERIES, "year")))
    n_trades = F.max(F.when(own, F.col("trades")))
    return df.groupBy(SERIES, F.col("year").cast("int").alias("test_year"), F.col("past.config_id").alias("chosen"),
                      F.col("past.result").alias("past_pnl_pct")).agg(
        F.max("__own").alias("pnl_pct"), n_trades.alias("n_trades"),
        F.try_divide(F.max(F.when(own, F.col("right"))), n_trades).alias("accuracy"),
        F.max(F.when(F.col("config_id") == BASELINE_CONFIG, F.col("result"))).alias("baseline_pnl_pct"),
        F.max("result").alias("best_pnl_pct"), (1 + F.count_if(F.col("result") > F.col("__own"))).cast("int").alias("chosen_rank"))
