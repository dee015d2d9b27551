"""Recurring checks around trading: data faults, the week's trade sheet, live results, the regime table, the account."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import TS, hour_start, week_start
from barwise.operators import monitoring as mon
from barwise.operators import portfolio as pf
from barwise.operators import regime as rg
from barwise.operators import signals as sg
from barwise.operators.bars import clean_bars
from barwise.plans.market import clean_weekly
from barwise.plans.signals import LEDGER_YEAR, bar_moves, strategy_configs, vote_ledger
from barwise.sources.tables import read_table, run_folder

SOURCES = (("weekly", "weekly_bars", week_start, 7 * 86400), ("hourly", "hourly_bars", hour_start, 3600))


def bar_quality_audit(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Faults of landed weekly and hourly bars per series; the bad bars are written as ``quarantine`` with their faults."""
    out = output_dir or run_folder(spark, "bar_quality")
    counts = []
    for source, table, period, seconds in SOURCES:
        bars = mon.bar_faults(read_table(spark, tables_dir, table), period(TS))
        bars.write.parquet(f"{out}/bars/source={source}")
        bars = spark.read.parquet(f"{out}/bars/source={source}")
        bars.where(F.size("faults") > 0).drop("period", "n_rows", "revised").write.parquet(f"{out}/quarantine/source={source}")
        counts.append(mon.fault_counts(bars, seconds).select(F.lit(source).alias("source"), "*"))
    return reduce(DataFrame.unionByName, counts)


def weekly_trade_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every active instrument: trade, hold or no decision this week, with direction, size, entry and stop price."""
    bars = read_table(spark, tables_dir, "weekly_bars")
    latest = bars.agg(F.max(F.unix_micros(TS))).first()[0]
    week = F.timestamp_micros(F.lit(latest).cast("long"))
    votes = read_table(spark, tables_dir, "model_votes").where(F.col(TS) == week)
    active = read_table(spark, tables_dir, "instruments").where("status = 'active'")
    return mon.trade_sheet(active, clean_bars(bars.where(F.col(TS) == week)), sg.vote_consensus(sg.latest_votes(votes)), week)


def live_vs_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each configuration's results since the year after the backtest against the backtest, with a verdict."""
    out = run_folder(spark, "live_vs_backtest")
    for side, year in (("backtest", LEDGER_YEAR), ("live", LEDGER_YEAR + 1)):
        vote_ledger(spark, tables_dir, year, open_end=side == "live").write.parquet(f"{out}/side={side}")
    return mon.live_vs_backtest(spark.read.parquet(out))


def regime_indicators(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The written regime table: every weekly bar with its indicators, scores and label."""
    out = output_dir or run_folder(spark, "regime_indicators")
    rg.regime_indicators(clean_weekly(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def portfolio_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equity of one account per configuration that takes the five best signals of each week, over all series.

    The trades taken and a summary for each configuration are written beside the result's data.
    """
    out = run_folder(spark, "portfolio")
    vote_ledger(spark, tables_dir).write.parquet(f"{out}/ledger")
    ledger = spark.read.parquet(f"{out}/ledger")
    pf.picked_trades(ledger).write.parquet(f"{out}/trades")
    pf.portfolio_equity(ledger, spark.read.parquet(f"{out}/trades")).write.parquet(f"{out}/equity")
    equity = spark.read.parquet(f"{out}/equity")
    equity.groupBy("config_id").agg(
        F.sum("n_taken").alias("trades"), F.max_by("equity", TS).alias("final_equity"),
        F.max(1 - F.col("equity") / F.col("peak_equity")).alias("deepest_drawdown")).write.parquet(f"{out}/summary")
    return equity


def config_choice_test(spark: SparkSession, tables_dir: str, first_year: int = 2020) -> DataFrame:
    """Does the configuration that won one year also win the next? One row per series and year; a summary by year is written."""
    out = run_folder(spark, "config_choice")
    # a year's ledger ends with the last bar whose next one is still in that year
    year = F.year(F.to_utc_timestamp(TS, F.current_timezone()))
    moves = bar_moves(spark, tables_dir, first_year, open_end=True).where(
        year == F.year(F.to_utc_timestamp("next_ts", F.current_timezone())))
    ledger = sg.signal_ledger(moves, strategy_configs(spark, tables_dir)).withColumn("year", year)
    pf.yearly_results(ledger).write.parquet(f"{out}/results")
    pf.chosen_configs(spark.read.parquet(f"{out}/results")).write.parquet(f"{out}/choices")
    choices = spark.read.parquet(f"{out}/choices")
    choices.groupBy("test_year").agg(*[F.sum(c).alias(c) for c in ("pnl_pct", "baseline_pnl_pct", "best_pnl_pct")]).write.parquet(f"{out}/summary")
    return choices
