"""Reports over signal ledgers and the all-signals table.

Every report is a grouped aggregation on ``(config_id, series_id)`` or
``series_id``. Parameter sweeps (thresholds, cohorts, tiers) are computed as
conditional aggregates in one pass and unpivoted afterwards, instead of
multiplying rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import SERIES, TS
from barwise.sources.configs import BASELINE_CONFIG

# Confidence thresholds of the sweep.
SWEEP_THRESHOLDS = (0.60, 0.62, 0.65, 0.68, 0.70, 0.72, 0.75, 0.78, 0.80)
# Consensus cohorts at one confidence gate: (name, lowest level, highest level).
COHORTS = (("level_2", 2, 2), ("level_3", 3, 3), ("level_2plus", 2, None))
COHORT_CONFIDENCE = 0.70
NEAR_MISS_BAND = (0.65, 0.70)
ADOPT_ACCURACY = 0.70
CAUTION_PNL_FACTOR = 1.1
WEAK_TIER_B_ACCURACY = 0.60
INVERT_ABOVE, KEEP_BELOW = 0.7, 0.3
BIG_MOVE_PCT = 3.0
RECENT_TRADES = 10
LOOSE_CONFIG, STRICT_CONFIG = "c2_conf68_inv", "c2_conf70_inv"

KEYS = ["config_id", SERIES]


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def _traded(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("should_trade"))


def ledger_summary(ledger: DataFrame) -> DataFrame:
    trade = F.col("should_trade")
    g = ledger.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_bars"),
        _count_if(trade).alias("n_trades"),
        _count_if(~trade).alias("n_holds"),
        _count_if(trade & F.col("correct")).alias("__correct"),
        F.avg(F.when(trade, F.col("avg_confidence"))).alias("avg_trade_confidence"),
    )
    return g.select(
        *KEYS,
        "n_bars",
        "n_trades",
        "n_holds",
        (F.col("n_trades") / F.col("n_bars")).alias("trade_rate"),
        (F.col("n_holds") / F.col("n_bars")).alias("hold_rate"),
        F.when(F.col("n_trades") > 0, F.col("__correct") / F.col("n_trades")).alias("accuracy"),
        "avg_trade_confidence",
    )


def accuracy_by_direction(ledger: DataFrame) -> DataFrame:
    direction = F.when(F.col("final_prediction") == 1, "long").otherwise("short")
    g = _traded(ledger).withColumn("direction", direction).groupBy(*KEYS, "direction").agg(
        F.count(F.lit(1)).alias("n_trades"), _count_if(F.col("correct")).alias("n_correct")
    )
    return g.withColumn("accuracy", F.col("n_correct") / F.col("n_trades"))


def accuracy_by_consensus(ledger: DataFrame) -> DataFrame:
    g = _traded(ledger).groupBy(*KEYS, "consensus_level").agg(
        F.count(F.lit(1)).alias("n_trades"), _count_if(F.col("correct")).alias("__correct")
    )
    return g.select(*KEYS, "consensus_level", "n_trades", (F.col("__correct") / F.col("n_trades")).alias("accuracy"))


def pnl_stats(ledger: DataFrame) -> DataFrame:
    """Summed P&L (no compounding), win rate, mean win, mean loss and payoff ratio."""
    trade, pnl = F.col("should_trade"), F.col("pnl_pct")
    g = ledger.groupBy(*KEYS).agg(
        _count_if(trade).alias("n_trades"),
        F.coalesce(F.sum(F.when(trade, pnl)), F.lit(0.0)).alias("total_pnl_pct"),
        F.avg(F.when(trade, pnl)).alias("avg_pnl_pct"),
        _count_if(trade & (pnl > 0)).alias("n_wins"),
        _count_if(trade & (pnl < 0)).alias("n_losses"),
        F.avg(F.when(trade & (pnl > 0), pnl)).alias("avg_win_pct"),
        F.avg(F.when(trade & (pnl < 0), F.abs(pnl))).alias("avg_loss_pct"),
    )
    return g.select(
        *KEYS,
        "n_trades",
        "total_pnl_pct",
        "avg_pnl_pct",
        "n_wins",
        "n_losses",
        F.when(F.col("n_trades") > 0, F.col("n_wins") / F.col("n_trades")).alias("win_rate"),
        "avg_win_pct",
        "avg_loss_pct",
        F.try_divide(F.col("avg_win_pct"), F.col("avg_loss_pct")).alias("payoff_ratio"),
    )


def config_performance(ledger: DataFrame) -> DataFrame:
    trade = F.col("should_trade")
    g = ledger.groupBy(*KEYS).agg(
        _count_if(trade).alias("n_trades"),
        _count_if(trade & F.col("correct")).alias("__correct"),
        F.coalesce(F.sum(F.when(trade, F.col("pnl_pct"))), F.lit(0.0)).alias("total_pnl_pct"),
    )
    return g.select(
        *KEYS,
        "n_trades",
        F.when(F.col("n_trades") > 0, F.col("__correct") / F.col("n_trades")).alias("accuracy"),
        "total_pnl_pct",
    )


def quorum_rule_study(ledger: DataFrame) -> DataFrame:
    """Each configuration's results under its stated quorum and under the ``auto`` one that is applied.

    Takes ledger rows with their ``quorum``, every configuration once under each rule.
    """
    sides = {"stated": "stated", "applied": "auto"}
    weeks = ledger.groupBy(*KEYS, TS).agg(*[
        F.max(F.when((F.col("quorum") == rule) & F.col("should_trade"), F.struct("correct", "pnl_pct"))).alias(side)
        for side, rule in sides.items()])
    traded = {side: F.col(side).isNotNull() for side in sides}
    stats = weeks.groupBy(*KEYS).agg(
        *[_count_if(traded[s]).alias(f"{s}_trades") for s in sides],
        _count_if(traded["applied"] & ~traded["stated"]).alias("added_trades"),
        _count_if(traded["stated"] & ~traded["applied"]).alias("dropped_trades"),
        *[_count_if(F.col(f"{s}.correct")).alias(f"__{s}_correct") for s in sides],
        *[F.coalesce(F.sum(f"{s}.pnl_pct"), F.lit(0.0)).alias(f"{s}_pnl_pct") for s in sides])
    accuracy = [F.when(F.col(f"{s}_trades") > 0, F.col(f"__{s}_correct") / F.col(f"{s}_trades")).alias(f"{s}_accuracy") for s in sides]
    return stats.select(*KEYS, "stated_trades", "applied_trades", "added_trades", "dropped_trades", *accuracy,
                        "stated_pnl_pct", "applied_pnl_pct")


def compare_configs(ledger: DataFrame, baseline: str = BASELINE_CONFIG) -> DataFrame:
    """Each configuration against the baseline configuration of the same series.

    The baseline values are spread with a window over the per-series rows
    instead of a self-join.
    """
    perf = config_performance(ledger)
    per_series = Window.partitionBy(SERIES)
    is_base = F.col("config_id") == baseline
    base = {c: F.max(F.when(is_base, F.col(c))).over(per_series) for c in ("n_trades", "accuracy", "total_pnl_pct")}
    perf = perf.withColumns({f"__base_{c}": e for c, e in base.items()})
    return perf.select(
        *KEYS,
        "n_trades",
        "accuracy",
        "total_pnl_pct",
        (F.col("n_trades") - F.col("__base_n_trades")).alias("diff_trades"),
        (F.col("accuracy") - F.col("__base_accuracy")).alias("diff_accuracy"),
        (F.col("total_pnl_pct") - F.col("__base_total_pnl_pct")).alias("diff_pnl_pct"),
        F.when(
            F.col("__base_n_trades") != 0,
            F.lit(100.0) * (F.col("n_trades") - F.col("__base_n_trades")) / F.col("__base_n_trades"),
        ).alias("trade_growth_pct"),
    )


def marginal_trades(ledger: DataFrame, loose: str = LOOSE_CONFIG, strict: str = STRICT_CONFIG) -> DataFrame:
    """Rows traded under the looser configuration but not under the stricter one.

    Both rows of a bar meet in one ``(series_id, ts)`` group, which the
    ledger's ``series_id`` partitioning already clusters: no extra shuffle.
    """
    rows = ledger.filter(F.col("config_id").isin(loose, strict) & F.col("should_trade"))
    is_loose = F.col("config_id") == loose
    g = rows.groupBy(SERIES, TS).agg(
        _count_if(is_loose).alias("__loose"),
        _count_if(~is_loose).alias("__strict"),
        F.max_by(F.struct("avg_confidence", "consensus_level", "correct", "pnl_pct"), is_loose.cast("int")).alias(
            "__row"
        ),
    )
    return g.filter((F.col("__loose") > 0) & (F.col("__strict") == 0)).select(SERIES, TS, "__row.*")


def untraded_periods(ledger: DataFrame) -> DataFrame:
    hold = ~F.col("should_trade")
    g = ledger.groupBy(*KEYS).agg(
        _count_if(hold).alias("n_untraded"),
        _count_if(hold & (F.col("actual_direction") == 1)).alias("n_up"),
        _count_if(hold & (F.col("actual_direction") != 1)).alias("n_down"),
    )
    return g.withColumn("up_share", F.when(F.col("n_untraded") > 0, F.col("n_up") / F.col("n_untraded")))


def missed_big_moves(ledger: DataFrame, threshold: float = BIG_MOVE_PCT) -> DataFrame:
    """Held rows whose absolute move exceeded ``threshold`` percent, largest first."""
    rows = ledger.filter(~F.col("should_trade") & (F.abs(F.col("price_change_pct")) > threshold))
    order = Window.partitionBy(*KEYS).orderBy(F.abs(F.col("price_change_pct")).desc(), F.col(TS))
    return rows.select(*KEYS, TS, "price_change_pct", F.row_number().over(order).alias("rank"))


def recent_trades(ledger: DataFrame, n: int = RECENT_TRADES) -> DataFrame:
    """The ``n`` newest trades per configuration and series, with the group's totals."""
    trades = _traded(ledger)
    group = Window.partitionBy(*KEYS)
    newest = Window.partitionBy(*KEYS).orderBy(F.col(TS).desc())
    df = trades.withColumns(
        {
            "rank": F.row_number().over(newest),
            "n_trades": F.count(F.lit(1)).over(group),
            "__correct": F.count(F.when(F.col("correct"), 1)).over(group),
            "total_pnl_pct": F.sum("pnl_pct").over(group),
        }
    )
    return df.filter(F.col("rank") <= n).select(
        *KEYS,
        F.col("rank").cast("int").alias("rank"),
        TS,
        "avg_confidence",
        "label",
        "correct",
        "pnl_pct",
        "n_trades",
        (F.col("__correct") / F.col("n_trades")).alias("accuracy"),
        "total_pnl_pct",
    )


def inverse_diagnostic(ledger: DataFrame, follow_configs: list[str]) -> DataFrame:
    """Raw and inverted accuracy of the configurations that follow the vote, per level and overall."""
    trades = _traded(ledger).filter(F.col("config_id").isin(follow_configs))
    g = trades.groupingSets(
        [["config_id", SERIES, "consensus_level"], ["config_id", SERIES]], "config_id", SERIES, "consensus_level"
    ).agg(F.count(F.lit(1)).alias("n_trades"), F.avg(F.col("correct").cast("double")).alias("raw_accuracy"))
    inv = F.lit(1.0) - F.col("raw_accuracy")
    return g.select(
        "config_id",
        SERIES,
        "consensus_level",
        "n_trades",
        "raw_accuracy",
        inv.alias("inverted_accuracy"),
        F.when(inv > INVERT_ABOVE, "invert").when(inv < KEEP_BELOW, "keep").otherwise("random").alias("verdict"),
    )


def _signal_stats(flags: DataFrame, thresholds, keys=(SERIES,), extra=()) -> DataFrame:
    """Per group of ``keys``: signal count and, per threshold, trades, hits, mean winning move, longs."""
    level, conf = F.col("consensus_level"), F.col("avg_confidence")
    aggs = [F.count(F.lit(1)).alias("n_signals")]
    for i, h in enumerate(thresholds):
        t = (level >= 2) & (conf >= h)
        aggs += [
            _count_if(t).alias(f"t{i}"),
            _count_if(t & F.col("correct_inv")).alias(f"c{i}"),
            F.avg(F.when(t & F.col("correct_inv"), F.abs(F.col("price_change_pct")))).alias(f"w{i}"),
            _count_if(t & (F.col("inv_pred") == 1)).alias(f"l{i}"),
        ]
    return flags.groupBy(*keys).agg(*aggs, *extra)


def threshold_sweep(flags: DataFrame, thresholds=SWEEP_THRESHOLDS, keys=(SERIES,)) -> DataFrame:
    """Trades of the inverted vote at each confidence threshold (consensus >= 2), per group of ``keys``."""
    stats = _signal_stats(flags, thresholds, keys)
    rows = F.array(
        *[
            F.struct(
                F.lit(h).cast("double").alias("threshold"),
                F.col(f"t{i}").alias("n_trades"),
                F.col(f"c{i}").alias("n_correct"),
                F.col(f"w{i}").alias("avg_win_pct"),
                F.col(f"l{i}").alias("n_long"),
            )
            for i, h in enumerate(thresholds)
        ]
    )
    df = stats.select(*keys, "n_signals", F.inline(rows)).filter(F.col("n_trades") > 0)
    return df.select(
        *keys,
        "threshold",
        "n_trades",
        (F.col("n_correct") / F.col("n_trades")).alias("accuracy"),
        "avg_win_pct",
        "n_long",
        (F.col("n_trades") - F.col("n_long")).alias("n_short"),
        (F.col("n_trades") / F.col("n_signals")).alias("trade_rate"),
    )


def consensus_cohorts(flags: DataFrame, confidence: float = COHORT_CONFIDENCE) -> DataFrame:
    """Trades at one confidence gate split by consensus cohort."""
    level, conf = F.col("consensus_level"), F.col("avg_confidence")
    ok, move = F.col("correct_inv"), F.abs(F.col("price_change_pct"))
    aggs = []
    for name, lo, hi in COHORTS:
        t = (level >= lo) & (conf >= confidence)
        if hi is not None:
            t = t & (level <= hi)
        aggs += [
            _count_if(t).alias(f"{name}_n"),
            _count_if(t & ok).alias(f"{name}_c"),
            F.coalesce(F.sum(F.when(t, F.when(ok, move).otherwise(-move))), F.lit(0.0)).alias(f"{name}_p"),
            F.coalesce(F.avg(F.when(t & ok, move)), F.lit(0.0)).alias(f"{name}_w"),
            F.coalesce(F.avg(F.when(t & ~ok, move)), F.lit(0.0)).alias(f"{name}_l"),
        ]
    stats = flags.groupBy(SERIES).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("cohort"),
                F.col(f"{name}_n").alias("n_trades"),
                F.col(f"{name}_c").alias("n_correct"),
                F.col(f"{name}_p").alias("net_pnl_pct"),
                F.col(f"{name}_w").alias("avg_win_pct"),
                F.col(f"{name}_l").alias("avg_loss_pct"),
            )
            for name, _, _ in COHORTS
        ]
    )
    df = stats.select(SERIES, F.inline(rows)).filter(F.col("n_trades") > 0)
    return df.select(
        SERIES,
        "cohort",
        "n_trades",
        (F.col("n_correct") / F.col("n_trades")).alias("accuracy"),
        "net_pnl_pct",
        "avg_win_pct",
        "avg_loss_pct",
    )


def confidence_band(flags: DataFrame, band=NEAR_MISS_BAND) -> DataFrame:
    """Near misses: majority consensus with confidence in ``[low, high)``."""
    lo, hi = band
    return flags.filter(
        (F.col("consensus_level") >= 2) & (F.col("avg_confidence") >= lo) & (F.col("avg_confidence") < hi)
    ).select(SERIES, TS, "avg_confidence", "consensus_level", "inv_pred", "correct_inv")


def _gate_choice(trades, accuracy):
    """Recommended gate and verdict on 0.68 from trades and accuracy at 0.65, 0.68 and 0.70."""
    t65, t68, t70 = trades
    a65, a68, _ = accuracy
    good68 = F.coalesce(a68 >= ADOPT_ACCURACY, F.lit(False))
    good65 = F.coalesce(a65 >= ADOPT_ACCURACY, F.lit(False))
    recommended = F.when(good68 & (t68 > t70), F.lit(0.68)).when(good65 & (t65 > t68), F.lit(0.65)).otherwise(
        F.lit(0.70)
    )
    verdict = F.when(good68 & (t68 > t70), "adopt").when(good68, "usable").otherwise("reject")
    return recommended, verdict


def threshold_study(flags: DataFrame, band=NEAR_MISS_BAND) -> DataFrame:
    """Per series: signals, trades and accuracy at 0.65 / 0.68 / 0.70, the recommended gate, near misses."""
    ths = (0.65, 0.68, 0.70)
    lo, hi = band
    near = (F.col("consensus_level") >= 2) & (F.col("avg_confidence") >= lo) & (F.col("avg_confidence") < hi)
    stats = _signal_stats(flags, ths, extra=[_count_if(near).alias("n_near_miss")])
    trades = [F.col(f"t{i}") for i in range(3)]
    acc = [F.when(F.col(f"t{i}") > 0, F.col(f"c{i}") / F.col(f"t{i}")) for i in range(3)]
    recommended, verdict = _gate_choice(trades, acc)
    return stats.select(
        SERIES,
        "n_signals",
        trades[0].alias("trades_65"),
        acc[0].alias("accuracy_65"),
        trades[1].alias("trades_68"),
        acc[1].alias("accuracy_68"),
        trades[2].alias("trades_70"),
        acc[2].alias("accuracy_70"),
        recommended.alias("recommended"),
        verdict.alias("verdict_68"),
        "n_near_miss",
    )


def recommend_config(flags: DataFrame) -> DataFrame:
    return threshold_study(flags).select(SERIES, "recommended", "verdict_68")


def tier_performance(graded: DataFrame) -> DataFrame:
    """Per series with signals: trades, hits and size-weighted P&L of each tier and in total.

    Takes every signal with its grade (null outside all tiers), so a series without a tier keeps its rows.
    """
    g = F.col("grade")
    weighted = F.col("pnl_pct") * F.col("position_size") / F.lit(10.0)
    aggs = []
    for name in ("A", "B", "C"):
        aggs += [
            _count_if(g == name).alias(f"{name}_n"),
            _count_if((g == name) & F.col("correct")).alias(f"{name}_c"),
            F.coalesce(F.sum(F.when(g == name, weighted)), F.lit(0.0)).alias(f"{name}_p"),
        ]
    aggs += [
        _count_if(g.isNotNull()).alias("total_n"),
        _count_if(g.isNotNull() & F.col("correct")).alias("total_c"),
        F.coalesce(F.sum(F.when(g.isNotNull(), weighted)), F.lit(0.0)).alias("total_p"),
    ]
    stats = graded.groupBy(SERIES).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("grade"),
                F.col(f"{name}_n").alias("n_trades"),
                F.col(f"{name}_c").alias("n_correct"),
                F.col(f"{name}_p").alias("pnl_pct"),
            )
            for name in ("A", "B", "C", "total")
        ]
    )
    df = stats.select(SERIES, F.inline(rows))
    acc = F.col("n_correct") / F.col("n_trades")
    accuracy = F.when(F.col("grade") == "total", F.when(F.col("n_trades") > 0, acc)).otherwise(
        F.when(F.col("n_trades") > 0, acc).otherwise(F.lit(0.0))
    )
    return df.select(SERIES, "grade", "n_trades", "n_correct", accuracy.alias("accuracy"), "pnl_pct")


def tier_vs_baseline(tier_perf: DataFrame, ledger: DataFrame, baseline: str = BASELINE_CONFIG) -> DataFrame:
    """Tiered totals against the baseline configuration, with a verdict per series."""
    tiers = tier_perf.groupBy(SERIES).agg(
        F.max(F.when(F.col("grade") == "total", F.col("n_trades"))).alias("tier_trades"),
        F.max(F.when(F.col("grade") == "total", F.col("accuracy"))).alias("tier_accuracy"),
        F.max(F.when(F.col("grade") == "total", F.col("pnl_pct"))).alias("tier_pnl_pct"),
        F.max(F.when(F.col("grade") == "B", F.col("n_trades"))).alias("__b_n"),
        F.max(F.when(F.col("grade") == "B", F.col("accuracy"))).alias("__b_acc"),
    )
    base = config_performance(ledger.filter(F.col("config_id") == baseline)).select(
        SERIES,
        F.col("n_trades").alias("base_trades"),
        F.col("accuracy").alias("base_accuracy"),
        F.col("total_pnl_pct").alias("base_pnl_pct"),
    )
    df = tiers.join(base, SERIES, "left").withColumns(
        {
            "base_trades": F.coalesce(F.col("base_trades"), F.lit(0).cast("bigint")),
            "base_pnl_pct": F.coalesce(F.col("base_pnl_pct"), F.lit(0.0)),
        }
    )
    adopt = F.coalesce(F.col("tier_accuracy") >= ADOPT_ACCURACY, F.lit(False)) & (
        F.col("tier_trades") > F.col("base_trades")
    )
    caution = F.col("tier_pnl_pct") > F.lit(CAUTION_PNL_FACTOR) * F.col("base_pnl_pct")
    return df.select(
        SERIES,
        "tier_trades",
        "tier_accuracy",
        "tier_pnl_pct",
        "base_trades",
        "base_accuracy",
        "base_pnl_pct",
        (F.col("tier_trades") - F.col("base_trades")).alias("diff_trades"),
        (F.col("tier_accuracy") - F.col("base_accuracy")).alias("diff_accuracy"),
        (F.col("tier_pnl_pct") - F.col("base_pnl_pct")).alias("diff_pnl_pct"),
        F.when(adopt, "adopt").when(caution, "caution").otherwise("reject").alias("verdict"),
        ((F.col("__b_n") > 0) & (F.col("__b_acc") < WEAK_TIER_B_ACCURACY)).alias("warn_b"),
    )


def loosen_gate_test(ledger: DataFrame, loose: str = LOOSE_CONFIG, strict: str = STRICT_CONFIG) -> DataFrame:
    """Both gates' results per series, the extra trades of the looser one and a verdict."""
    perf = config_performance(ledger.filter(F.col("config_id").isin(loose, strict)))
    sides = perf.groupBy(SERIES).agg(
        *[
            F.max(F.when(F.col("config_id") == cid, F.col(c))).alias(f"{c}_{tag}")
            for cid, tag in ((loose, "68"), (strict, "70"))
            for c in ("n_trades", "accuracy", "total_pnl_pct")
        ]
    )
    marg = marginal_trades(ledger, loose, strict).groupBy(SERIES).agg(
        F.count(F.lit(1)).alias("n_marginal"), _count_if(F.col("correct")).alias("marginal_correct")
    )
    df = sides.join(marg, SERIES, "left")
    good = F.coalesce(F.col("accuracy_68") >= ADOPT_ACCURACY, F.lit(False))
    more = F.col("n_trades_68") > F.col("n_trades_70")
    return df.select(
        SERIES,
        F.col("n_trades_68").alias("trades_68"),
        "accuracy_68",
        F.col("total_pnl_pct_68").alias("pnl_68"),
        F.col("n_trades_70").alias("trades_70"),
        "accuracy_70",
        F.col("total_pnl_pct_70").alias("pnl_70"),
        F.coalesce(F.col("n_marginal"), F.lit(0).cast("bigint")).alias("n_marginal"),
        F.coalesce(F.col("marginal_correct"), F.lit(0).cast("bigint")).alias("marginal_correct"),
        F.when(good & more, "adopt").when(good, "usable").otherwise("reject").alias("verdict"),
    )


def _pnl_curve(ledger: DataFrame) -> DataFrame:
    """Ledger weeks with the cumulative P&L (``__cum``), its running peak (``__peak``, at least 0) and the drawdown.

    Summed as decimals in week order, from 0 before the first week; a week
    without a known P&L adds 0.
    """
    run = Window.partitionBy(*KEYS).orderBy(TS).rowsBetween(Window.unboundedPreceding, 0)
    pnl = F.coalesce(F.col("pnl_pct"), F.lit(0.0)).cast("decimal(38,18)")
    curve = ledger.select(*KEYS, TS, "should_trade", "pnl_pct", F.sum(pnl).over(run).alias("__cum"))
    curve = curve.withColumn("__peak", F.greatest(F.max("__cum").over(run), F.lit(0).cast("decimal(38,18)")))
    return curve.withColumn("__dd", F.col("__peak") - F.col("__cum"))


def equity_curve(ledger: DataFrame) -> DataFrame:
    """Week by week per configuration and series: cumulative summed P&L, its running peak and the drawdown.

    The curve behind ``ledger_drawdown``, for charting; the running peak
    starts at 0, so a fall from the start counts as drawdown too.
    """
    curve = _pnl_curve(ledger)
    return curve.select(
        *KEYS,
        TS,
        "should_trade",
        "pnl_pct",
        F.col("__cum").cast("double").alias("cum_pnl_pct"),
        F.col("__peak").cast("double").alias("peak_pnl_pct"),
        F.col("__dd").cast("double").alias("drawdown_pct"),
    )


def ledger_drawdown(ledger: DataFrame) -> DataFrame:
    """Per configuration and series: the deepest fall of the cumulative P&L curve.

    P&L is summed week by week without compounding, as in the P&L report,
    from 0 before the first week; held weeks add 0 and so does a traded week
    whose move is unknown. A week's drawdown is the running peak of the curve
    (never below the starting 0) minus the curve. ``max_drawdown_pct`` is the
    largest; ``trough_ts`` is the first week that reaches it and
    ``peak_pnl_pct`` the peak it fell from (both null when the curve never
    falls). The curve is summed as decimals, so equal levels stay equal and
    the trough week does not depend on row order.

    The running window and the aggregation share one partitioning on the
    ledger keys, so the ledger is shuffled once.
    """
    curve = _pnl_curve(ledger)
    g = curve.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        _count_if(F.col("should_trade")).alias("n_trades"),
        F.max_by("__cum", TS).alias("__final"),
        F.max("__dd").alias("__max_dd"),
        F.min_by(F.struct(TS, "__peak"), F.struct(-F.col("__dd"), F.col(TS))).alias("__trough"),
    )
    fell = F.col("__max_dd") > 0
    return g.select(
        *KEYS,
        "n_weeks",
        "n_trades",
        F.col("__final").cast("double").alias("total_pnl_pct"),
        F.col("__max_dd").cast("double").alias("max_drawdown_pct"),
        F.when(fell, F.col("__trough.__peak")).cast("double").alias("peak_pnl_pct"),
        F.when(fell, F.col(f"__trough.{TS}")).alias("trough_ts"),
    )


def accuracy_by_regime(ledger: DataFrame, regimes: DataFrame) -> DataFrame:
    """Per configuration, series and market regime of the signal week: weeks, trades, accuracy and P&L.

    Each ledger week takes the regime label of its own bar, which is known
    when the signal is given (the trade is on the following week's move).
    ``accuracy`` is null for a regime without trades; ``total_pnl_pct`` is
    the summed P&L of its trades (0 without trades). Every ledger week has a
    bar and so a label, so no week is lost in the join.
    """
    trade, correct = F.col("should_trade"), F.col("correct")
    labelled = ledger.join(regimes.select(SERIES, TS, "regime"), [SERIES, TS])
    g = labelled.groupBy(*KEYS, "regime").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        _count_if(trade).alias("n_trades"),
        _count_if(trade & correct).alias("n_correct"),
        F.coalesce(F.sum(F.when(trade, F.col("pnl_pct"))), F.lit(0.0)).alias("total_pnl_pct"),
    )
    return g.select(
        *KEYS,
        "regime",
        "n_weeks",
        "n_trades",
        "n_correct",
        F.when(F.col("n_trades") > 0, F.col("n_correct") / F.col("n_trades")).alias("accuracy"),
        "total_pnl_pct",
    )


def regime_threshold_sweep(flags: DataFrame, regimes: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """The threshold sweep of the inverted vote split by the market regime of the signal week.

    Shows whether the best confidence gate differs between bull, bear and
    consolidation weeks; ``trade_rate`` is relative to the signals of that
    series and regime.
    """
    labelled = flags.join(regimes.select(SERIES, TS, "regime"), [SERIES, TS])
    return threshold_sweep(labelled, thresholds, keys=(SERIES, "regime"))
