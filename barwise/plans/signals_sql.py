"""Reference SQL (DuckDB dialect) for the signal and evaluation jobs in ``signals.py``.

The statements share one chain of CTEs: clean bars, latest votes, consensus
per bar, the 2025 moves, the ledger of every configuration and the
all-signals table. Configurations are cross-joined here, which is fine for a
reference on small tables.
"""

from __future__ import annotations

from barwise.plans.market_sql import CLEAN_WEEKLY, REGIME_BASE

YEAR_START = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
YEAR_END = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

VOTES = """votes AS (
  SELECT series_id, ts, model, p_up FROM model_votes WHERE p_up IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_id, ts, model ORDER BY scored_at DESC, run_id DESC) = 1
),
cons AS (
  SELECT series_id, ts, up_votes, (n - up_votes)::INT AS down_votes,
    greatest(up_votes, n - up_votes)::INT AS consensus_level, conf_sum / n AS avg_confidence,
    CASE WHEN up_votes > n - up_votes THEN 1 ELSE 0 END AS majority
  FROM (
    SELECT series_id, ts, (count(*) FILTER (WHERE p_up > 0.5))::INT AS up_votes, count(*)::INT AS n,
      list_reduce(list_sort(list(greatest(p_up, 1.0 - p_up))), lambda a, x: a + x) AS conf_sum
    FROM votes GROUP BY series_id, ts
  )
)"""

MOVES = f"""moves_all AS (
  SELECT b.series_id, b.ts, b.close,
    lead(b.ts) OVER w AS next_ts, lead(b.close) OVER w AS next_close,
    c.consensus_level AS lvl0, c.avg_confidence AS conf0, c.majority AS maj0,
    lag(c.consensus_level) OVER w AS lvl1, lag(c.avg_confidence) OVER w AS conf1, lag(c.majority) OVER w AS maj1
  FROM clean b LEFT JOIN cons c USING (series_id, ts)
  WINDOW w AS (PARTITION BY b.series_id ORDER BY b.ts)
),
moves AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS week,
    100.0 * (next_close / NULLIF(close, 0) - 1) AS price_change_pct,
    CASE WHEN next_close > close THEN 1 ELSE 0 END AS actual_direction
  FROM moves_all WHERE ts >= {YEAR_START} AND ts < {YEAR_END} AND next_ts < {YEAR_END}
)"""

LEDGER = """picked AS (
  SELECT k.config_id, k.min_consensus, k.min_confidence, k.inverse, m.series_id, m.ts, m.week, m.close,
    m.next_close, m.price_change_pct, m.actual_direction,
    CASE WHEN k.feature_lag = 1 THEN m.lvl1 ELSE m.lvl0 END AS lvl,
    CASE WHEN k.feature_lag = 1 THEN m.conf1 ELSE m.conf0 END AS conf,
    CASE WHEN k.feature_lag = 1 THEN m.maj1 ELSE m.maj0 END AS maj
  FROM moves m CROSS JOIN strategy_configs k
),
gated AS (
  SELECT *, COALESCE(lvl >= min_consensus AND conf >= min_confidence, false) AS trade FROM picked
),
ledger AS (
  SELECT config_id, series_id, ts, week::INT AS week, close, next_close, price_change_pct,
    actual_direction::INT AS actual_direction, trade AS should_trade, lvl::INT AS consensus_level,
    conf AS avg_confidence, final_prediction,
    CASE WHEN final_prediction IS NULL THEN 'hold'
         ELSE (CASE WHEN final_prediction = 1 THEN 'long' ELSE 'short' END)
              || (CASE WHEN inverse THEN ' (inverted)' ELSE '' END) END AS label,
    CASE WHEN trade THEN final_prediction = actual_direction END AS correct,
    CASE WHEN NOT trade THEN 0.0
         WHEN final_prediction = actual_direction THEN abs(price_change_pct)
         ELSE -abs(price_change_pct) END AS pnl_pct
  FROM (SELECT *, (CASE WHEN trade THEN CASE WHEN inverse THEN 1 - maj ELSE maj END END)::INT AS final_prediction
        FROM gated)
)"""

FLAGS = """flags AS (
  SELECT series_id, ts, lvl0::INT AS consensus_level, conf0 AS avg_confidence, maj0::INT AS raw_pred,
    (1 - maj0)::INT AS inv_pred, actual_direction::INT AS actual_direction, price_change_pct,
    (1 - maj0) = actual_direction AS correct_inv,
    conf0 >= 0.65 AS conf_65, conf0 >= 0.68 AS conf_68, conf0 >= 0.70 AS conf_70, conf0 >= 0.72 AS conf_72,
    conf0 >= 0.75 AS conf_75, lvl0 >= 2 AS level_2plus, lvl0 = 3 AS level_3
  FROM moves WHERE lvl0 IS NOT NULL
),
tiers AS (
  SELECT series_id, ts, grade, size::INT AS position_size, inv_pred AS direction, correct_inv AS correct,
    CASE WHEN correct_inv THEN abs(price_change_pct) ELSE -abs(price_change_pct) END AS pnl_pct
  FROM (
    SELECT *, CASE WHEN consensus_level = 2 AND avg_confidence >= 0.70 THEN 'A'
                   WHEN consensus_level = 2 AND avg_confidence >= 0.68 AND avg_confidence < 0.70 THEN 'B'
                   WHEN consensus_level = 3 AND avg_confidence >= 0.72 THEN 'C' END AS grade,
              CASE WHEN consensus_level = 2 AND avg_confidence >= 0.70 THEN 10
                   WHEN consensus_level = 2 AND avg_confidence >= 0.68 AND avg_confidence < 0.70 THEN 5
                   WHEN consensus_level = 3 AND avg_confidence >= 0.72 THEN 5 END AS size
    FROM flags
  ) WHERE grade IS NOT NULL
)"""

BASE = f"WITH {CLEAN_WEEKLY}, {VOTES}, {MOVES}, {LEDGER}, {FLAGS}"

VOTE_BACKTEST_LEDGER_SQL = f"""{BASE}
SELECT config_id, series_id, ts, week, close, next_close, price_change_pct, actual_direction, should_trade,
  consensus_level, avg_confidence, final_prediction, label, correct, pnl_pct FROM ledger"""

CONSENSUS_VOTE_SQL = f"""WITH {VOTES}
SELECT k.config_id, c.series_id, c.ts, c.up_votes, c.down_votes, c.consensus_level, c.avg_confidence,
  (c.consensus_level >= k.min_consensus AND c.avg_confidence >= k.min_confidence) AS should_trade,
  CASE WHEN c.consensus_level >= k.min_consensus AND c.avg_confidence >= k.min_confidence
       THEN c.majority END::INT AS prediction
FROM cons c CROSS JOIN strategy_configs k"""

INVERT_SIGNAL_SQL = f"""WITH {VOTES},
dec AS (
  SELECT k.config_id, k.inverse, c.series_id, c.ts,
    CASE WHEN c.consensus_level >= k.min_consensus AND c.avg_confidence >= k.min_confidence
         THEN CASE WHEN k.inverse THEN 1 - c.majority ELSE c.majority END END::INT AS final_prediction
  FROM cons c CROSS JOIN strategy_configs k
)
SELECT config_id, series_id, ts, final_prediction,
  CASE WHEN final_prediction IS NULL THEN 'hold'
       ELSE (CASE WHEN final_prediction = 1 THEN 'long' ELSE 'short' END)
            || (CASE WHEN inverse THEN ' (inverted)' ELSE '' END) END AS label
FROM dec"""

SIGNAL_FLAGS_SQL = f"""{BASE}
SELECT series_id, ts, consensus_level, avg_confidence, raw_pred, inv_pred, actual_direction, price_change_pct,
  correct_inv, conf_65, conf_68, conf_70, conf_72, conf_75, level_2plus, level_3 FROM flags"""

ASSIGN_TIERS_SQL = f"""{BASE}
SELECT series_id, ts, grade, position_size, direction, correct, pnl_pct FROM tiers"""

LATEST_SIGNALS_SQL = f"""WITH {CLEAN_WEEKLY}, {VOTES},
last_bar AS (SELECT series_id, ts, close FROM clean QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) = 1),
gates AS (SELECT * FROM (VALUES ('A', 2, 0.70, 10), ('B', 2, 0.68, 5), ('C', 3, 0.72, 5)) g(grade, lvl, conf, size))
SELECT l.series_id, l.ts, l.close, g.grade,
  CASE WHEN 1 - c.majority = 1 THEN 'long' ELSE 'short' END AS direction,
  c.consensus_level, c.avg_confidence, g.size::INT AS position_size
FROM last_bar l JOIN cons c USING (series_id, ts) JOIN gates g
  ON c.consensus_level >= g.lvl AND c.avg_confidence >= g.conf"""

VALIDATION_ACCURACY_SQL = f"""WITH {CLEAN_WEEKLY}, {VOTES},
mv AS (SELECT series_id, ts, close, lead(close) OVER (PARTITION BY series_id ORDER BY ts) AS next_close FROM clean),
per_model AS (
  SELECT v.series_id, v.model, count(*) AS n,
    avg(CASE WHEN (v.p_up > 0.5) = (m.next_close > m.close) THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM votes v JOIN mv m USING (series_id, ts)
  WHERE m.close IS NOT NULL AND m.next_close IS NOT NULL
  GROUP BY v.series_id, v.model
)
SELECT series_id, model, n, accuracy FROM per_model
UNION ALL
SELECT series_id, 'mean', NULL::BIGINT, avg(accuracy) FROM per_model GROUP BY series_id"""

LEDGER_SUMMARY_SQL = f"""{BASE}
SELECT config_id, series_id, count(*) AS n_bars, count(*) FILTER (WHERE should_trade) AS n_trades,
  count(*) FILTER (WHERE NOT should_trade) AS n_holds,
  (count(*) FILTER (WHERE should_trade)) / count(*) AS trade_rate,
  (count(*) FILTER (WHERE NOT should_trade)) / count(*) AS hold_rate,
  (count(*) FILTER (WHERE should_trade AND correct)) / NULLIF(count(*) FILTER (WHERE should_trade), 0) AS accuracy,
  avg(avg_confidence) FILTER (WHERE should_trade) AS avg_trade_confidence
FROM ledger GROUP BY config_id, series_id"""

ACCURACY_BY_DIRECTION_SQL = f"""{BASE}
SELECT config_id, series_id, CASE WHEN final_prediction = 1 THEN 'long' ELSE 'short' END AS direction,
  count(*) AS n_trades, count(*) FILTER (WHERE correct) AS n_correct,
  (count(*) FILTER (WHERE correct)) / count(*) AS accuracy
FROM ledger WHERE should_trade GROUP BY ALL"""

ACCURACY_BY_CONSENSUS_SQL = f"""{BASE}
SELECT config_id, series_id, consensus_level, count(*) AS n_trades,
  (count(*) FILTER (WHERE correct)) / count(*) AS accuracy
FROM ledger WHERE should_trade GROUP BY ALL"""

PNL_STATS_SQL = f"""{BASE}
SELECT config_id, series_id, n_trades, total_pnl_pct, avg_pnl_pct, n_wins, n_losses,
  n_wins / NULLIF(n_trades, 0) AS win_rate, avg_win_pct, avg_loss_pct, avg_win_pct / NULLIF(avg_loss_pct, 0) AS payoff_ratio
FROM (
  SELECT config_id, series_id, count(*) FILTER (WHERE should_trade) AS n_trades,
    COALESCE(sum(pnl_pct) FILTER (WHERE should_trade), 0.0) AS total_pnl_pct,
    avg(pnl_pct) FILTER (WHERE should_trade) AS avg_pnl_pct,
    count(*) FILTER (WHERE should_trade AND pnl_pct > 0) AS n_wins,
    count(*) FILTER (WHERE should_trade AND pnl_pct < 0) AS n_losses,
    avg(pnl_pct) FILTER (WHERE should_trade AND pnl_pct > 0) AS avg_win_pct,
    avg(abs(pnl_pct)) FILTER (WHERE should_trade AND pnl_pct < 0) AS avg_loss_pct
  FROM ledger GROUP BY config_id, series_id
)"""

PERF = """perf AS (
  SELECT config_id, series_id, count(*) FILTER (WHERE should_trade) AS n_trades,
    (count(*) FILTER (WHERE should_trade AND correct)) / NULLIF(count(*) FILTER (WHERE should_trade), 0) AS accuracy,
    COALESCE(sum(pnl_pct) FILTER (WHERE should_trade), 0.0) AS total_pnl_pct
  FROM ledger GROUP BY config_id, series_id
)"""

COMPARE_CONFIGS_SQL = f"""{BASE}, {PERF}
SELECT p.config_id, p.series_id, p.n_trades, p.accuracy, p.total_pnl_pct,
  p.n_trades - b.n_trades AS diff_trades, p.accuracy - b.accuracy AS diff_accuracy,
  p.total_pnl_pct - b.total_pnl_pct AS diff_pnl_pct,
  CASE WHEN b.n_trades <> 0 THEN 100.0 * (p.n_trades - b.n_trades) / b.n_trades END AS trade_growth_pct
FROM perf p LEFT JOIN (SELECT * FROM perf WHERE config_id = 'c2_conf70_inv') b USING (series_id)"""

MARGINAL = """marginal AS (
  SELECT l.series_id, l.ts, l.avg_confidence, l.consensus_level, l.correct, l.pnl_pct
  FROM ledger l
  WHERE l.config_id = 'c2_conf68_inv' AND l.should_trade AND NOT EXISTS (
    SELECT 1 FROM ledger s WHERE s.config_id = 'c2_conf70_inv' AND s.should_trade
      AND s.series_id = l.series_id AND s.ts = l.ts)
)"""

MARGINAL_TRADES_SQL = f"{BASE}, {MARGINAL} SELECT * FROM marginal"

UNTRADED_PERIODS_SQL = f"""{BASE}
SELECT config_id, series_id, count(*) FILTER (WHERE NOT should_trade) AS n_untraded,
  count(*) FILTER (WHERE NOT should_trade AND actual_direction = 1) AS n_up,
  count(*) FILTER (WHERE NOT should_trade AND actual_direction <> 1) AS n_down,
  (count(*) FILTER (WHERE NOT should_trade AND actual_direction = 1))
    / NULLIF(count(*) FILTER (WHERE NOT should_trade), 0) AS up_share
FROM ledger GROUP BY config_id, series_id"""

MISSED_BIG_MOVES_SQL = f"""{BASE}
SELECT config_id, series_id, ts, price_change_pct,
  row_number() OVER (PARTITION BY config_id, series_id ORDER BY abs(price_change_pct) DESC, ts)::INT AS rank
FROM ledger WHERE NOT should_trade AND abs(price_change_pct) > 3.0"""

RECENT_TRADES_SQL = f"""{BASE}
SELECT * FROM (
  SELECT config_id, series_id,
    row_number() OVER (PARTITION BY config_id, series_id ORDER BY ts DESC)::INT AS rank,
    ts, avg_confidence, label, correct, pnl_pct,
    count(*) OVER g AS n_trades,
    (count(*) FILTER (WHERE correct) OVER g) / count(*) OVER g AS accuracy,
    sum(pnl_pct) OVER g AS total_pnl_pct
  FROM ledger WHERE should_trade
  WINDOW g AS (PARTITION BY config_id, series_id)
) WHERE rank <= 10"""

INVERSE_DIAGNOSTIC_SQL = f"""{BASE}
SELECT config_id, series_id, consensus_level, n_trades, raw_accuracy, 1.0 - raw_accuracy AS inverted_accuracy,
  CASE WHEN 1.0 - raw_accuracy > 0.7 THEN 'invert' WHEN 1.0 - raw_accuracy < 0.3 THEN 'keep' ELSE 'random' END AS verdict
FROM (
  SELECT config_id, series_id, consensus_level, count(*) AS n_trades, avg(correct::INT::DOUBLE) AS raw_accuracy
  FROM ledger WHERE should_trade AND config_id IN (SELECT config_id FROM strategy_configs WHERE NOT inverse)
  GROUP BY GROUPING SETS ((config_id, series_id, consensus_level), (config_id, series_id))
)"""

THRESHOLD_SWEEP_SQL = f"""{BASE},
th AS (SELECT unnest([0.60, 0.62, 0.65, 0.68, 0.70, 0.72, 0.75, 0.78, 0.80])::DOUBLE AS threshold),
n_sig AS (SELECT series_id, count(*) AS n FROM flags GROUP BY series_id)
SELECT f.series_id, th.threshold, count(*) AS n_trades, avg(correct_inv::INT::DOUBLE) AS accuracy,
  avg(abs(price_change_pct)) FILTER (WHERE correct_inv) AS avg_win_pct,
  count(*) FILTER (WHERE inv_pred = 1) AS n_long, count(*) FILTER (WHERE inv_pred <> 1) AS n_short,
  count(*) / any_value(n_sig.n) AS trade_rate
FROM flags f JOIN th ON f.consensus_level >= 2 AND f.avg_confidence >= th.threshold
  JOIN n_sig USING (series_id)
GROUP BY f.series_id, th.threshold"""

CONSENSUS_COHORTS_SQL = f"""{BASE},
cohorts AS (SELECT * FROM (VALUES ('level_2', 2, 2), ('level_3', 3, 3), ('level_2plus', 2, 1000000)) c(cohort, lo, hi))
SELECT f.series_id, c.cohort, count(*) AS n_trades, avg(correct_inv::INT::DOUBLE) AS accuracy,
  sum(CASE WHEN correct_inv THEN abs(price_change_pct) ELSE -abs(price_change_pct) END) AS net_pnl_pct,
  COALESCE(avg(abs(price_change_pct)) FILTER (WHERE correct_inv), 0.0) AS avg_win_pct,
  COALESCE(avg(abs(price_change_pct)) FILTER (WHERE NOT correct_inv), 0.0) AS avg_loss_pct
FROM flags f JOIN cohorts c ON f.consensus_level BETWEEN c.lo AND c.hi AND f.avg_confidence >= 0.70
GROUP BY f.series_id, c.cohort"""

CONFIDENCE_BAND_SQL = f"""{BASE}
SELECT series_id, ts, avg_confidence, consensus_level, inv_pred, correct_inv FROM flags
WHERE consensus_level >= 2 AND avg_confidence >= 0.65 AND avg_confidence < 0.70"""

STUDY = """study AS (
  SELECT series_id, count(*) AS n_signals,
    count(*) FILTER (WHERE consensus_level >= 2 AND avg_confidence >= 0.65) AS trades_65,
    avg(correct_inv::INT::DOUBLE) FILTER (WHERE consensus_level >= 2 AND avg_confidence >= 0.65) AS accuracy_65,
    count(*) FILTER (WHERE consensus_level >= 2 AND avg_confidence >= 0.68) AS trades_68,
    avg(correct_inv::INT::DOUBLE) FILTER (WHERE consensus_level >= 2 AND avg_confidence >= 0.68) AS accuracy_68,
    count(*) FILTER (WHERE consensus_level >= 2 AND avg_confidence >= 0.70) AS trades_70,
    avg(correct_inv::INT::DOUBLE) FILTER (WHERE consensus_level >= 2 AND avg_confidence >= 0.70) AS accuracy_70,
    count(*) FILTER (WHERE consensus_level >= 2 AND avg_confidence >= 0.65 AND avg_confidence < 0.70) AS n_near_miss
  FROM flags GROUP BY series_id
),
chosen AS (
  SELECT *,
    CASE WHEN COALESCE(accuracy_68 >= 0.70, false) AND trades_68 > trades_70 THEN 0.68
         WHEN COALESCE(accuracy_65 >= 0.70, false) AND trades_65 > trades_68 THEN 0.65 ELSE 0.70 END::DOUBLE AS recommended,
    CASE WHEN COALESCE(accuracy_68 >= 0.70, false) AND trades_68 > trades_70 THEN 'adopt'
         WHEN COALESCE(accuracy_68 >= 0.70, false) THEN 'usable' ELSE 'reject' END AS verdict_68
  FROM study
)"""

RECOMMEND_CONFIG_SQL = f"{BASE}, {STUDY} SELECT series_id, recommended, verdict_68 FROM chosen"

THRESHOLD_STUDY_SQL = f"""{BASE}, {STUDY}
SELECT series_id, n_signals, trades_65, accuracy_65, trades_68, accuracy_68, trades_70, accuracy_70,
  recommended, verdict_68, n_near_miss FROM chosen"""

TIER_PERF = """tier_perf AS (
  SELECT s.series_id, g.grade,
    count(t.grade) AS n_trades, count(*) FILTER (WHERE t.correct) AS n_correct,
    CASE WHEN count(t.grade) > 0 THEN (count(*) FILTER (WHERE t.correct)) / count(t.grade)
         WHEN g.grade = 'total' THEN NULL ELSE 0.0 END AS accuracy,
    COALESCE(sum(t.pnl_pct * t.position_size / 10.0), 0.0) AS pnl_pct
  FROM (SELECT DISTINCT series_id FROM flags) s
  CROSS JOIN (VALUES ('A'), ('B'), ('C'), ('total')) g(grade)
  LEFT JOIN tiers t ON t.series_id = s.series_id AND (t.grade = g.grade OR g.grade = 'total')
  GROUP BY s.series_id, g.grade
)"""

TIER_PERFORMANCE_SQL = f"{BASE}, {TIER_PERF} SELECT series_id, grade, n_trades, n_correct, accuracy, pnl_pct FROM tier_perf"

TIER_VS_BASELINE_SQL = f"""{BASE}, {TIER_PERF}, {PERF},
tt AS (
  SELECT series_id,
    max(n_trades) FILTER (WHERE grade = 'total') AS tier_trades,
    max(accuracy) FILTER (WHERE grade = 'total') AS tier_accuracy,
    max(pnl_pct) FILTER (WHERE grade = 'total') AS tier_pnl_pct,
    max(n_trades) FILTER (WHERE grade = 'B') AS b_n, max(accuracy) FILTER (WHERE grade = 'B') AS b_acc
  FROM tier_perf GROUP BY series_id
),
j AS (
  SELECT tt.*, COALESCE(b.n_trades, 0) AS base_trades, b.accuracy AS base_accuracy,
    COALESCE(b.total_pnl_pct, 0.0) AS base_pnl_pct
  FROM tt LEFT JOIN (SELECT * FROM perf WHERE config_id = 'c2_conf70_inv') b USING (series_id)
)
SELECT series_id, tier_trades, tier_accuracy, tier_pnl_pct, base_trades, base_accuracy, base_pnl_pct,
  tier_trades - base_trades AS diff_trades, tier_accuracy - base_accuracy AS diff_accuracy,
  tier_pnl_pct - base_pnl_pct AS diff_pnl_pct,
  CASE WHEN COALESCE(tier_accuracy >= 0.70, false) AND tier_trades > base_trades THEN 'adopt'
       WHEN tier_pnl_pct > 1.1 * base_pnl_pct THEN 'caution' ELSE 'reject' END AS verdict,
  (b_n > 0 AND b_acc < 0.60) AS warn_b
FROM j"""

LOOSEN_GATE_TEST_SQL = f"""{BASE}, {PERF}, {MARGINAL},
sides AS (
  SELECT series_id,
    max(n_trades) FILTER (WHERE config_id = 'c2_conf68_inv') AS trades_68,
    max(accuracy) FILTER (WHERE config_id = 'c2_conf68_inv') AS accuracy_68,
    max(total_pnl_pct) FILTER (WHERE config_id = 'c2_conf68_inv') AS pnl_68,
    max(n_trades) FILTER (WHERE config_id = 'c2_conf70_inv') AS trades_70,
    max(accuracy) FILTER (WHERE config_id = 'c2_conf70_inv') AS accuracy_70,
    max(total_pnl_pct) FILTER (WHERE config_id = 'c2_conf70_inv') AS pnl_70
  FROM perf WHERE config_id IN ('c2_conf68_inv', 'c2_conf70_inv') GROUP BY series_id
),
mg AS (SELECT series_id, count(*) AS n_marginal, count(*) FILTER (WHERE correct) AS marginal_correct
       FROM marginal GROUP BY series_id)
SELECT s.series_id, trades_68, accuracy_68, pnl_68, trades_70, accuracy_70, pnl_70,
  COALESCE(n_marginal, 0) AS n_marginal, COALESCE(marginal_correct, 0) AS marginal_correct,
  CASE WHEN COALESCE(accuracy_68 >= 0.70, false) AND trades_68 > trades_70 THEN 'adopt'
       WHEN COALESCE(accuracy_68 >= 0.70, false) THEN 'usable' ELSE 'reject' END AS verdict
FROM sides s LEFT JOIN mg USING (series_id)"""

LEDGER_IO_SQL = f"""{BASE}
SELECT config_id, count(*) AS n_rows, count(*) FILTER (WHERE should_trade) AS n_trades
FROM ledger GROUP BY config_id"""

PNL_CURVE = """curve AS (
  SELECT config_id, series_id, ts, should_trade, pnl_pct,
    sum(CAST(COALESCE(pnl_pct, 0.0) AS DECIMAL(38,18))) OVER (
      PARTITION BY config_id, series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM ledger
),
peaks AS (
  SELECT *, greatest(max(cum) OVER (PARTITION BY config_id, series_id ORDER BY ts
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS peak
  FROM curve
),
dd AS (SELECT *, peak - cum AS drawdown FROM peaks)"""

EQUITY_CURVE_SQL = f"""{BASE}, {PNL_CURVE}
SELECT config_id, series_id, ts, should_trade, pnl_pct, CAST(cum AS DOUBLE) AS cum_pnl_pct,
  CAST(peak AS DOUBLE) AS peak_pnl_pct, CAST(drawdown AS DOUBLE) AS drawdown_pct
FROM dd"""

LEDGER_DRAWDOWN_SQL = f"""{BASE}, {PNL_CURVE},
totals AS (
  SELECT config_id, series_id, count(*) AS n_weeks, count(*) FILTER (WHERE should_trade) AS n_trades,
    max(drawdown) AS max_dd
  FROM dd GROUP BY config_id, series_id
),
finals AS (
  SELECT config_id, series_id, cum AS final_cum FROM dd
  QUALIFY row_number() OVER (PARTITION BY config_id, series_id ORDER BY ts DESC) = 1
),
troughs AS (
  SELECT d.config_id, d.series_id, d.ts AS trough_ts, d.peak
  FROM dd d JOIN totals t USING (config_id, series_id)
  WHERE t.max_dd > 0 AND d.drawdown = t.max_dd
  QUALIFY row_number() OVER (PARTITION BY d.config_id, d.series_id ORDER BY d.ts) = 1
)
SELECT t.config_id, t.series_id, t.n_weeks, t.n_trades, CAST(f.final_cum AS DOUBLE) AS total_pnl_pct,
  CAST(t.max_dd AS DOUBLE) AS max_drawdown_pct, CAST(r.peak AS DOUBLE) AS peak_pnl_pct, r.trough_ts
FROM totals t JOIN finals f USING (config_id, series_id) LEFT JOIN troughs r USING (config_id, series_id)"""

ACCURACY_BY_REGIME_SQL = f"""{REGIME_BASE}, {VOTES}, {MOVES}, {LEDGER}
SELECT config_id, series_id, regime, n_weeks, n_trades, n_correct,
  CASE WHEN n_trades > 0 THEN n_correct / n_trades END AS accuracy, total_pnl_pct
FROM (
  SELECT l.config_id, l.series_id, r.regime, count(*) AS n_weeks,
    count(*) FILTER (WHERE l.should_trade) AS n_trades,
    count(*) FILTER (WHERE l.should_trade AND l.correct) AS n_correct,
    COALESCE(sum(l.pnl_pct) FILTER (WHERE l.should_trade), 0.0) AS total_pnl_pct
  FROM ledger l JOIN regimes r ON r.series_id = l.series_id AND r.ts = l.ts
  GROUP BY l.config_id, l.series_id, r.regime
)"""

REGIME_THRESHOLD_SWEEP_SQL = f"""{REGIME_BASE}, {VOTES}, {MOVES},
sig AS (
  SELECT m.series_id, m.ts, m.lvl0 AS consensus_level, m.conf0 AS avg_confidence, (1 - m.maj0)::INT AS inv_pred,
    m.price_change_pct, (1 - m.maj0) = m.actual_direction AS correct_inv, r.regime
  FROM moves m JOIN regimes r ON r.series_id = m.series_id AND r.ts = m.ts
  WHERE m.lvl0 IS NOT NULL
),
th AS (SELECT unnest([0.60, 0.62, 0.65, 0.68, 0.70, 0.72, 0.75, 0.78, 0.80])::DOUBLE AS threshold),
n_sig AS (SELECT series_id, regime, count(*) AS n FROM sig GROUP BY series_id, regime)
SELECT s.series_id, s.regime, th.threshold, count(*) AS n_trades, avg(correct_inv::INT::DOUBLE) AS accuracy,
  avg(abs(price_change_pct)) FILTER (WHERE correct_inv) AS avg_win_pct,
  count(*) FILTER (WHERE inv_pred = 1) AS n_long, count(*) FILTER (WHERE inv_pred <> 1) AS n_short,
  count(*) / any_value(n_sig.n) AS trade_rate
FROM sig s JOIN th ON s.consensus_level >= 2 AND s.avg_confidence >= th.threshold
  JOIN n_sig ON n_sig.series_id = s.series_id AND n_sig.regime = s.regime
GROUP BY s.series_id, s.regime, th.threshold"""

SIGNALS_SQL = {
    "consensus_vote": CONSENSUS_VOTE_SQL,
    "invert_signal": INVERT_SIGNAL_SQL,
    "vote_backtest_ledger": VOTE_BACKTEST_LEDGER_SQL,
    "signal_flags": SIGNAL_FLAGS_SQL,
    "assign_tiers": ASSIGN_TIERS_SQL,
    "latest_signals": LATEST_SIGNALS_SQL,
    "validation_accuracy": VALIDATION_ACCURACY_SQL,
    "ledger_summary": LEDGER_SUMMARY_SQL,
    "accuracy_by_direction": ACCURACY_BY_DIRECTION_SQL,
    "accuracy_by_consensus": ACCURACY_BY_CONSENSUS_SQL,
    "pnl_stats": PNL_STATS_SQL,
    "compare_configs": COMPARE_CONFIGS_SQL,
    "marginal_trades": MARGINAL_TRADES_SQL,
    "untraded_periods": UNTRADED_PERIODS_SQL,
    "missed_big_moves": MISSED_BIG_MOVES_SQL,
    "recent_trades": RECENT_TRADES_SQL,
    "inverse_diagnostic": INVERSE_DIAGNOSTIC_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "consensus_cohorts": CONSENSUS_COHORTS_SQL,
    "confidence_band": CONFIDENCE_BAND_SQL,
    "recommend_config": RECOMMEND_CONFIG_SQL,
    "threshold_study": THRESHOLD_STUDY_SQL,
    "tier_performance": TIER_PERFORMANCE_SQL,
    "tier_vs_baseline": TIER_VS_BASELINE_SQL,
    "loosen_gate_test": LOOSEN_GATE_TEST_SQL,
    "ledger_drawdown": LEDGER_DRAWDOWN_SQL,
    "equity_curve": EQUITY_CURVE_SQL,
    "regime_threshold_sweep": REGIME_THRESHOLD_SWEEP_SQL,
    "accuracy_by_regime": ACCURACY_BY_REGIME_SQL,
}
