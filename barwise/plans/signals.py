"""Signal and evaluation jobs: from model votes to ledgers and reports.

Inputs are the weekly bars (earliest delivery per key, NaN as null), the
model votes (latest scoring run per bar and model) and the strategy
configurations. The ledger covers one calendar year (2025 by default).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import SERIES, TS, utc_instant
from barwise.operators import evaluation as ev
from barwise.operators import regime as rg
from barwise.operators import signals as sg
from barwise.plans.market import clean_weekly
from barwise.sources.configs import StrategyConfig, load_strategy_configs
from barwise.sources.tables import read_table

LEDGER_YEAR = 2025


def weekly_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar: up and down votes, consensus level, mean confidence and majority of the latest model votes."""
    return sg.vote_consensus(sg.latest_votes(read_table(spark, tables_dir, "model_votes")))


def strategy_configs(spark: SparkSession, tables_dir: str) -> list[StrategyConfig]:
    """The strategy configurations of the folder, to be applied as literals."""
    return load_strategy_configs(read_table(spark, tables_dir, "strategy_configs"))


def year_votes(spark: SparkSession, tables_dir: str, frame: DataFrame, year: int, open_end: bool = False) -> DataFrame:
    """Consensus of the bars in a ledger frame; only votes from the frame's first bar to the year's end are read.

    The lower bound is one aggregate over the frame (a single value on the
    driver), so the vote scan skips the history before it.
    """
    first = frame.agg(F.min(F.unix_micros(TS))).first()[0]
    end = utc_instant("9999-01-01" if open_end else f"{year + 1}-01-01")
    votes = read_table(spark, tables_dir, "model_votes").filter(F.col(TS) < end)
    if first is not None:
        votes = votes.filter(F.col(TS) >= F.timestamp_micros(F.lit(first)))
    return sg.vote_consensus(sg.latest_votes(votes))


def bar_moves(spark: SparkSession, tables_dir: str, year: int = LEDGER_YEAR, open_end: bool = False) -> DataFrame:
    """Bars of the year with their move and consensus, reading only the bars and votes the year needs."""
    frame = sg.ledger_frame(clean_weekly(spark, tables_dir), year, open_end)
    return sg.bar_moves(frame, year_votes(spark, tables_dir, frame, year, open_end), year, open_end)


def vote_ledger(spark: SparkSession, tables_dir: str, year: int = LEDGER_YEAR, open_end: bool = False) -> DataFrame:
    """Week-by-week ledger of every configuration over one calendar year, or from then on."""
    return sg.signal_ledger(bar_moves(spark, tables_dir, year, open_end), strategy_configs(spark, tables_dir))


def all_signals(spark: SparkSession, tables_dir: str, year: int = LEDGER_YEAR) -> DataFrame:
    """Every voted bar of the year, ungated, with the inverse vote and threshold flags."""
    return sg.signal_flags(bar_moves(spark, tables_dir, year))


def gated_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configuration's gated long/short decision for every voted bar."""
    df = sg.consensus_vote(weekly_consensus(spark, tables_dir), strategy_configs(spark, tables_dir))
    return df.drop("inverse")


def inverted_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configuration's gated decision after its inversion, with the trade label."""
    df = sg.consensus_vote(weekly_consensus(spark, tables_dir), strategy_configs(spark, tables_dir))
    return sg.invert_signal(df).select("config_id", SERIES, TS, "final_prediction", "label")


def tiered_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every signal of the ledger year graded into tiers A, B or C with a position size, trading against the vote."""
    return sg.assign_tiers(all_signals(spark, tables_dir))


def live_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each series' latest bar, each live gate its inverted vote passes, with direction and size."""
    return sg.latest_signals(clean_weekly(spark, tables_dir), weekly_consensus(spark, tables_dir))


def model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and model: accuracy of the model's vote against the realised next-week direction, and the mean."""
    votes = sg.latest_votes(read_table(spark, tables_dir, "model_votes"))
    return sg.validation_accuracy(clean_weekly(spark, tables_dir), votes)


def ledger_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configuration and series: bars, trades, holds, trade and hold rates, accuracy and mean traded confidence."""
    return ev.ledger_summary(vote_ledger(spark, tables_dir))


def ledger_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deepest fall of each configuration's cumulative P&L per series over the ledger year."""
    return ev.ledger_drawdown(vote_ledger(spark, tables_dir))


def equity_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-by-week cumulative P&L, running peak and drawdown of every configuration per series."""
    return ev.equity_curve(vote_ledger(spark, tables_dir))


def regime_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and regime of the signal week: trades and accuracy of the inverted vote at each threshold."""
    regimes = rg.regime_classify(rg.regime_scores(clean_weekly(spark, tables_dir)))
    return ev.regime_threshold_sweep(all_signals(spark, tables_dir), regimes)


def regime_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each configuration's trades fared in bull, bear and consolidation weeks."""
    regimes = rg.regime_classify(rg.regime_scores(clean_weekly(spark, tables_dir)))
    return ev.accuracy_by_regime(vote_ledger(spark, tables_dir), regimes)


def direction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configuration and series: number and accuracy of long and of short trades."""
    return ev.accuracy_by_direction(vote_ledger(spark, tables_dir))


def consensus_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configuration and series: trades and accuracy at each consensus level."""
    return ev.accuracy_by_consensus(vote_ledger(spark, tables_dir))


def pnl_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configuration and series: summed P&L, win rate, mean win, mean loss and payoff ratio."""
    return ev.pnl_stats(vote_ledger(spark, tables_dir))


def config_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configuration's trades, accuracy and P&L per series against the baseline configuration."""
    return ev.compare_configs(vote_ledger(spark, tables_dir))


def extra_loose_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades the 0.68 inverted gate takes that the 0.70 inverted gate does not."""
    return ev.marginal_trades(vote_ledger(spark, tables_dir))


def untraded_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configuration and series: weeks sat out and how often those weeks went up or down."""
    return ev.untraded_periods(vote_ledger(spark, tables_dir))


def missed_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held weeks whose move exceeded 3 percent, largest first."""
    return ev.missed_big_moves(vote_ledger(spark, tables_dir))


def trade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configuration and series: trade totals and the ten newest trades."""
    return ev.recent_trades(vote_ledger(spark, tables_dir))


def inversion_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw against inverted accuracy of the vote, overall and per consensus level: does trading against it pay?"""
    follow = [c.config_id for c in strategy_configs(spark, tables_dir) if not c.inverse]
    return ev.inverse_diagnostic(vote_ledger(spark, tables_dir), follow)


def sweep_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: trades, accuracy and direction mix of the inverted vote at each confidence threshold."""
    return ev.threshold_sweep(all_signals(spark, tables_dir))


def cohort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At confidence 0.70: trades and accuracy with two-of-three, unanimous and any-majority consensus."""
    return ev.consensus_cohorts(all_signals(spark, tables_dir))


def near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals with majority consensus whose confidence falls just short of the gate, in [0.65, 0.70)."""
    return ev.confidence_band(all_signals(spark, tables_dir))


def quorum_report(spark: SparkSession, tables_dir: str, year: int = LEDGER_YEAR) -> DataFrame:
    """What each configuration's quorum does: its results as stated and when few votes need fewer in agreement."""
    configs = strategy_configs(spark, tables_dir)
    both = [*configs, *[replace(c, quorum="auto") for c in configs]]
    return ev.quorum_rule_study(sg.ledger_by_quorum(bar_moves(spark, tables_dir, year), both))


def gate_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: the recommended confidence gate (0.65, 0.68 or 0.70) and a verdict on loosening to 0.68."""
    return ev.recommend_config(all_signals(spark, tables_dir))


def tier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: trades, accuracy and size-weighted P&L of tiers A, B and C and their total."""
    return ev.tier_performance(sg.grade_signals(all_signals(spark, tables_dir)))


def tier_study(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Tiered strategy against the baseline gate; writes the per-tier table beside the verdicts."""
    from barwise.sources.tables import run_folder

    out = output_dir or run_folder(spark, "tier_study")
    bar_moves(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/moves")
    moves = spark.read.parquet(f"{out}/moves")  # both sides start from them
    per_tier = ev.tier_performance(sg.grade_signals(sg.signal_flags(moves)))
    per_tier.write.mode("overwrite").parquet(f"{out}/tier_performance")
    stored = spark.read.parquet(f"{out}/tier_performance")
    return ev.tier_vs_baseline(stored, sg.signal_ledger(moves, strategy_configs(spark, tables_dir)))


def loosen_gate_study(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Loosening the inverted gate from 0.70 to 0.68; writes the list of extra trades."""
    from barwise.sources.tables import run_folder

    out = output_dir or run_folder(spark, "loosen_gate")
    ledger = vote_ledger(spark, tables_dir)
    ledger.write.mode("overwrite").parquet(f"{out}/ledger")
    stored = spark.read.parquet(f"{out}/ledger")
    ev.marginal_trades(stored).write.mode("overwrite").parquet(f"{out}/marginal_trades")
    return ev.loosen_gate_test(stored)


def threshold_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole threshold study: writes the all-signals, sweep and cohort tables, returns the summary."""
    from barwise.sources.tables import run_folder

    out = output_dir or run_folder(spark, "threshold_study")
    all_signals(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/signals")
    flags = spark.read.parquet(f"{out}/signals")
    ev.threshold_sweep(flags).write.mode("overwrite").parquet(f"{out}/sweep")
    ev.consensus_cohorts(flags).write.mode("overwrite").parquet(f"{out}/cohorts")
    return ev.threshold_study(flags)

