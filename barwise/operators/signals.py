"""From per-model votes to gated, optionally inverted, trade signals.

The long votes table ``(series_id, ts, model, p_up)`` is the seam between
models and signals. Everything here is grouping, windows and projections;
configurations are applied as literal columns (see ``sources.configs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import SERIES, TS, div, series_window, utc_instant
from barwise.sources.configs import StrategyConfig, configs_array

# Live gates of the dashboard: (grade, minimum consensus level, minimum
# confidence, position size). They overlap, so a bar can pass several.
LIVE_GATES = (("A", 2, 0.70, 10), ("B", 2, 0.68, 5), ("C", 3, 0.72, 5))

# Historical tiers, disjoint: (grade, consensus level, lowest confidence,
# confidence upper bound or None, position size).
TIERS = (("A", 2, 0.70, None, 10), ("B", 2, 0.68, 0.70, 5), ("C", 3, 0.72, None, 5))

# Confidence flags of the all-signals table.
FLAG_THRESHOLDS = ((65, 0.65), (68, 0.68), (70, 0.70), (72, 0.72), (75, 0.75))


def latest_votes(raw_votes: DataFrame) -> DataFrame:
    """One vote per ``(series_id, ts, model)``: the latest scoring run with a probability."""
    return (
        raw_votes.filter(F.col("p_up").isNotNull())
        .groupBy(SERIES, TS, "model")
        .agg(F.max_by("p_up", F.struct("scored_at", "run_id")).alias("p_up"))
    )


def vote_consensus(votes: DataFrame) -> DataFrame:
    """Per ``(series_id, ts)``: up and down votes, consensus level, mean confidence, majority.

    A vote is up when ``p_up > 0.5``; its confidence is ``max(p_up, 1 - p_up)``
    and the mean includes dissenters. Confidences are added in ascending
    order so the mean does not depend on row order.
    """
    conf = F.greatest(F.col("p_up"), F.lit(1.0) - F.col("p_up"))
    g = votes.groupBy(SERIES, TS).agg(
        F.count(F.when(F.col("p_up") > 0.5, 1)).cast("int").alias("up_votes"),
        F.count(F.lit(1)).cast("int").alias("__n"),
        F.array_sort(F.collect_list(conf)).alias("__conf"),
    )
    total = F.aggregate("__conf", F.lit(0.0), lambda acc, x: acc + x)
    return g.select(
        SERIES,
        TS,
        "up_votes",
        (F.col("__n") - F.col("up_votes")).cast("int").alias("down_votes"),
        F.greatest("up_votes", F.col("__n") - F.col("up_votes")).cast("int").alias("consensus_level"),
        (total / F.col("__n")).alias("avg_confidence"),
        (F.col("up_votes") > F.col("__n") - F.col("up_votes")).cast("int").alias("majority"),
    )


def required_level(votes, cfg) -> F.Column:
    """Votes that must agree: ``min_consensus``, or under the ``auto`` quorum two thirds of fewer than five votes."""
    auto = (cfg["quorum"] == "auto") & (votes < 5)
    return F.when(auto, F.greatest(F.lit(2), F.floor(F.lit(0.67) * votes))).otherwise(cfg["min_consensus"])


def _gate(votes, cfg) -> F.Column:
    """Whether a consensus passes a configuration; ``votes`` gives its columns by name."""
    enough = votes["consensus_level"] >= required_level(votes["up_votes"] + votes["down_votes"], cfg)
    return enough & (votes["avg_confidence"] >= cfg["min_confidence"])


def _final(prediction, cfg) -> F.Column:
    return F.when(cfg["inverse"], F.lit(1) - prediction).otherwise(prediction)


def _label(final, cfg) -> F.Column:
    base = F.when(final == 1, F.lit("long")).otherwise(F.lit("short"))
    text = F.when(cfg["inverse"], F.concat(base, F.lit(" (inverted)"))).otherwise(base)
    return F.when(final.isNull(), F.lit("hold")).otherwise(text)


def consensus_vote(consensus: DataFrame, configs: list[StrategyConfig]) -> DataFrame:
    """Every configuration's gate applied to every voted bar."""
    df = consensus.withColumn("__cfg", F.explode(configs_array(configs)))
    cfg = F.col("__cfg")
    trade = _gate({c: F.col(c) for c in ("up_votes", "down_votes", "consensus_level", "avg_confidence")}, cfg)
    return df.select(
        cfg["config_id"].alias("config_id"),
        SERIES,
        TS,
        "up_votes",
        "down_votes",
        "consensus_level",
        "avg_confidence",
        trade.alias("should_trade"),
        F.when(trade, F.col("majority")).cast("int").alias("prediction"),
        cfg["inverse"].alias("inverse"),
    )


def invert_signal(decisions: DataFrame) -> DataFrame:
    """Final direction and label of gated decisions (needs ``prediction`` and ``inverse``)."""
    cfg = F.struct(F.col("inverse").alias("inverse"))
    final = _final(F.col("prediction"), cfg).cast("int")
    return decisions.withColumns({"final_prediction": final}).withColumn(
        "label", _label(F.col("final_prediction"), cfg)
    )


def _year_bounds(year: int, open_end: bool = False):
    return utc_instant(f"{year}-01-01"), utc_instant("9999-01-01" if open_end else f"{year + 1}-01-01")


def ledger_frame(bars: DataFrame, year: int, open_end: bool = False) -> DataFrame:
    """The only bars a ledger of ``year`` looks at: the year's bars and each series' last bar before it.

    ``bar_moves`` on this frame gives the same rows as on the whole history:
    the bar before the year only lends its consensus to the year's first bar,
    and a bar whose next bar falls outside the year is dropped either way.
    Only series with bars in the year get their earlier bar, so a series that
    stopped long ago does not pull the frame (and the vote scan bounded by
    it) back in time. The year filter sits on the grouping key of the
    deduplication, so it reaches the scan; the history is read for
    ``(series_id, ts)`` only and shrinks to one row per series before it is
    shuffled. With ``open_end`` all later years belong to the ledger too.
    """
    start, end = _year_bounds(year, open_end)
    ts = F.col(TS)
    in_year = bars.filter((ts >= start) & (ts < end)).select(SERIES, TS, "close")
    before = (
        bars.filter(ts < end)
        .groupBy(SERIES)
        .agg(F.max(F.when(ts < start, ts)).alias(TS), F.count(F.when(ts >= start, 1)).alias("__in_year"))
        .filter(F.col(TS).isNotNull() & (F.col("__in_year") > 0))
        .select(SERIES, TS, F.lit(None).cast("double").alias("close"))
    )
    return in_year.unionByName(before)


def bar_moves(bars: DataFrame, consensus: DataFrame, year: int, open_end: bool = False) -> DataFrame:
    """Bars of ``year`` whose next bar is in ``year``, with the move and the consensus at t and t-1.

    The consensus is attached with one equi-join on ``(series_id, ts)``; the
    previous bar's consensus is then a ``lag`` in the same window pass. With
    ``open_end`` all later years count as ``year``.
    """
    start, end = _year_bounds(year, open_end)
    joined = bars.select(SERIES, TS, "close").join(consensus, [SERIES, TS], "left")
    cons = F.when(
        F.col("consensus_level").isNotNull(),
        F.struct("up_votes", "down_votes", "consensus_level", "avg_confidence", "majority"),
    )
    w = series_window()
    df = joined.withColumns(
        {
            "next_ts": F.lead(TS).over(w),
            "next_close": F.lead("close").over(w),
            "cons_0": cons,
            "cons_1": F.lag(cons).over(w),
        }
    )
    df = df.filter((F.col(TS) >= start) & (F.col(TS) < end) & (F.col("next_ts") < end))
    return df.withColumns(
        {
            "week": F.row_number().over(w),
            "price_change_pct": F.lit(100.0) * (div(F.col("next_close"), F.col("close")) - 1),
            "actual_direction": F.when(F.col("next_close") > F.col("close"), 1).otherwise(0),
        }
    )


def _pnl(correct, move) -> F.Column:
    return F.when(correct.isNull(), F.lit(0.0)).when(correct, F.abs(move)).otherwise(-F.abs(move))


def signal_ledger(moves: DataFrame, configs: list[StrategyConfig]) -> DataFrame:
    """Week-by-week ledger per configuration, scored against the realised move."""
    return ledger_by_quorum(moves, configs).drop("quorum")


def ledger_by_quorum(moves: DataFrame, configs: list[StrategyConfig]) -> DataFrame:
    """The ledger with each configuration's ``quorum`` rule, for configurations that come under both."""
    df = moves.withColumn("__cfg", F.explode(configs_array(configs)))
    cfg = F.col("__cfg")
    cons = F.when(cfg["feature_lag"] == 1, F.col("cons_1")).otherwise(F.col("cons_0"))
    df = df.withColumn("__cons", cons)
    c = F.col("__cons")
    trade = F.coalesce(_gate(c, cfg), F.lit(False))
    df = df.withColumns(
        {
            "should_trade": trade,
            "final_prediction": F.when(trade, _final(c["majority"], cfg)).cast("int"),
        }
    )
    correct = F.when(F.col("should_trade"), F.col("final_prediction") == F.col("actual_direction"))
    return df.select(
        cfg["config_id"].alias("config_id"),
        cfg["quorum"].alias("quorum"),
        SERIES,
        TS,
        F.col("week").cast("int").alias("week"),
        "close",
        "next_close",
        "price_change_pct",
        F.col("actual_direction").cast("int").alias("actual_direction"),
        "should_trade",
        c["consensus_level"].alias("consensus_level"),
        c["avg_confidence"].alias("avg_confidence"),
        "final_prediction",
        _label(F.col("final_prediction"), cfg).alias("label"),
        correct.alias("correct"),
        _pnl(correct, F.col("price_change_pct")).alias("pnl_pct"),
    )


def signal_flags(moves: DataFrame) -> DataFrame:
    """Every voted bar's ungated vote, its inverse, outcome and threshold flags."""
    c = F.col("cons_0")
    df = moves.filter(c.isNotNull()).select(
        SERIES,
        TS,
        c["consensus_level"].alias("consensus_level"),
        c["avg_confidence"].alias("avg_confidence"),
        c["majority"].cast("int").alias("raw_pred"),
        (F.lit(1) - c["majority"]).cast("int").alias("inv_pred"),
        "actual_direction",
        "price_change_pct",
    )
    flags = {"correct_inv": F.col("inv_pred") == F.col("actual_direction")}
    flags.update({f"conf_{name}": F.col("avg_confidence") >= h for name, h in FLAG_THRESHOLDS})
    flags["level_2plus"] = F.col("consensus_level") >= 2
    flags["level_3"] = F.col("consensus_level") == 3
    return df.withColumns(flags)


def grade_signals(flags: DataFrame) -> DataFrame:
    """Every signal with its tier, position size and P&L; the first two are null outside all tiers."""
    level, conf = F.col("consensus_level"), F.col("avg_confidence")
    grade = None
    size = None
    for name, lvl, lo, hi, pos in TIERS:
        cond = (level == lvl) & (conf >= lo)
        if hi is not None:
            cond = cond & (conf < hi)
        grade = F.when(cond, F.lit(name)) if grade is None else grade.when(cond, F.lit(name))
        size = F.when(cond, F.lit(pos)) if size is None else size.when(cond, F.lit(pos))
    return flags.select(
        SERIES,
        TS,
        grade.alias("grade"),
        size.cast("int").alias("position_size"),
        F.col("inv_pred").alias("direction"),
        F.col("correct_inv").alias("correct"),
        _pnl(F.col("correct_inv"), F.col("price_change_pct")).alias("pnl_pct"),
    )


def assign_tiers(flags: DataFrame) -> DataFrame:
    """Grade signals into disjoint tiers; ungraded signals give no row."""
    return grade_signals(flags).filter(F.col("grade").isNotNull())


def latest_signals(bars: DataFrame, consensus: DataFrame) -> DataFrame:
    """Each live gate that the latest bar's inverted vote passes."""
    last = bars.groupBy(SERIES).agg(F.max_by(F.struct(TS, "close"), TS).alias("__last")).select(
        SERIES, "__last.*"
    )
    df = last.join(consensus, [SERIES, TS], "inner")
    gates = F.array(
        *[
            F.struct(F.lit(g).alias("grade"), F.lit(lvl).alias("lvl"), F.lit(conf).alias("conf"), F.lit(size).alias("size"))
            for g, lvl, conf, size in LIVE_GATES
        ]
    )
    df = df.withColumn("__gate", F.explode(gates))
    gate = F.col("__gate")
    df = df.filter((F.col("consensus_level") >= gate["lvl"]) & (F.col("avg_confidence") >= gate["conf"]))
    return df.select(
        SERIES,
        TS,
        "close",
        gate["grade"].alias("grade"),
        F.when(F.lit(1) - F.col("majority") == 1, F.lit("long")).otherwise(F.lit("short")).alias("direction"),
        "consensus_level",
        "avg_confidence",
        gate["size"].cast("int").alias("position_size"),
    )


def validation_accuracy(bars: DataFrame, votes: DataFrame) -> DataFrame:
    """Per series and model: how often the vote matched the next bar's direction, plus their mean."""
    w = series_window()
    moves = bars.select(SERIES, TS, "close").withColumn("next_close", F.lead("close").over(w)).filter(
        F.col("close").isNotNull() & F.col("next_close").isNotNull()
    )
    scored = votes.join(moves, [SERIES, TS], "inner").withColumn(
        "__hit", ((F.col("p_up") > 0.5) == (F.col("next_close") > F.col("close"))).cast("int")
    )
    per_model = scored.groupBy(SERIES, "model").agg(
        F.count(F.lit(1)).alias("n"), F.avg("__hit").alias("accuracy")
    )
    mean = per_model.groupBy(SERIES).agg(
        F.lit("mean").alias("model"), F.lit(None).cast("bigint").alias("n"), F.avg("accuracy").alias("accuracy")
    )
    return per_model.unionByName(mean)
