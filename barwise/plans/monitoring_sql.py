"""Reference SQL (DuckDB dialect) for the jobs in ``monitoring.py``."""

from __future__ import annotations

from barwise.plans.market_sql import CLEAN_WEEKLY
from barwise.plans.signals_sql import BASE, VOTES, YEAR_END, YEAR_START

_VALUES = [f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END" for c in ("open", "high", "low", "close", "volumefrom", "volumeto")]


def _audit(source: str, table: str, period: str) -> str:
    names = ("o", "h", "l", "c", "vf", "vt")
    return f"""SELECT '{source}' AS source, series_id, sum(n_rows)::BIGINT AS n_rows, count(*) AS n_bars,
  count(*) FILTER (WHERE n_versions > 1) AS n_revised,
  date_diff('{period}', min(p), max(p)) {'// 7' if source == 'weekly' else ''} + 1 - count(DISTINCT p) AS n_gaps,
  count(*) FILTER (WHERE no_price) AS n_no_price, count(*) FILTER (WHERE not_positive) AS n_not_positive,
  count(*) FILTER (WHERE bad_range) AS n_bad_range, count(*) FILTER (WHERE no_price OR not_positive OR bad_range) AS n_bad
FROM (
  SELECT *, date_trunc('{'week' if source == 'weekly' else 'hour'}', ts) AS p,
    o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL AS no_price,
    COALESCE(o <= 0, false) OR COALESCE(h <= 0, false) OR COALESCE(l <= 0, false) OR COALESCE(c <= 0, false) AS not_positive,
    COALESCE(h < l, false) OR COALESCE(h < o, false) OR COALESCE(h < c, false) OR COALESCE(l > o, false) OR COALESCE(l > c, false) AS bad_range
  FROM (
    SELECT series_id, ts, {', '.join(f'{v} AS {n}' for v, n in zip(_VALUES, names))},
      count(*) OVER k AS n_rows, count(DISTINCT concat_ws('|', {', '.join(f"COALESCE(({v})::VARCHAR, '-')" for v in _VALUES)})) OVER k AS n_versions
    FROM {table} WINDOW k AS (PARTITION BY series_id, ts)
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY ingest_seq) = 1
  )
) GROUP BY series_id"""


BAR_QUALITY_AUDIT_SQL = f"{_audit('weekly', 'weekly_bars', 'day')} UNION ALL {_audit('hourly', 'hourly_bars', 'hour')}"

WEEKLY_TRADE_SHEET_SQL = f"""WITH {CLEAN_WEEKLY}, {VOTES},
this_week AS (SELECT max(ts) AS ts FROM weekly_bars),
decided AS (
  SELECT i.series_id, w.ts, b.close, c.consensus_level AS lvl, c.avg_confidence AS conf, c.majority,
    CASE WHEN b.close IS NULL OR b.close <= 0 THEN 'no_price' WHEN c.consensus_level IS NULL THEN 'no_votes'
      WHEN (c.consensus_level = 2 AND c.avg_confidence >= 0.70) OR (c.consensus_level = 3 AND c.avg_confidence > 0.78) THEN 'trade'
      ELSE 'hold' END AS action
  FROM instruments i CROSS JOIN this_week w
  LEFT JOIN clean b ON b.series_id = i.series_id AND b.ts = w.ts
  LEFT JOIN cons c ON c.series_id = i.series_id AND c.ts = w.ts
  WHERE i.status = 'active'
)
SELECT series_id, ts, action, CASE WHEN action = 'trade' THEN CASE majority WHEN 0 THEN 'long' ELSE 'short' END END AS direction,
  CASE WHEN action <> 'trade' THEN 0 WHEN lvl = 2 THEN 10 ELSE 5 END AS position_size,
  CASE WHEN action = 'trade' THEN close END AS entry_price,
  CASE WHEN action = 'trade' THEN close * CASE majority WHEN 0 THEN 0.95 ELSE 1.05 END END AS stop_price,
  lvl AS consensus_level, conf AS avg_confidence
FROM decided"""

_LIVE = BASE.replace(YEAR_END, "TIMESTAMPTZ '9999-01-01 00:00:00+00'").replace(YEAR_START, YEAR_END)


def _side(side: str, base: str) -> str:
    return f"""{side}_rows AS ({base} SELECT * FROM ledger),
{side}_keys AS (SELECT DISTINCT config_id, series_id FROM {side}_rows),
{side}_sums AS (
  SELECT *, sum(COALESCE(pnl_pct, 0)) OVER w AS total, sum(correct::INT) OVER w AS n_right
  FROM {side}_rows WHERE should_trade WINDOW w AS (PARTITION BY config_id, series_id ORDER BY ts)
),
{side}_falls AS (
  SELECT *, greatest(0, max(total) OVER (PARTITION BY config_id, series_id ORDER BY ts)) - total AS fall,
    sum((NOT correct)::INT) OVER (PARTITION BY config_id, series_id, n_right) AS streak FROM {side}_sums
),
{side} AS (
  SELECT config_id, series_id, count(*) AS trades, avg(correct::INT) AS accuracy, COALESCE(sum(pnl_pct), 0) AS total,
    avg(pnl_pct) FILTER (WHERE pnl_pct > 0) AS win, avg(-pnl_pct) FILTER (WHERE pnl_pct < 0) AS loss, max(fall) AS fall, max(streak) AS streak
  FROM {side}_falls GROUP BY ALL
)"""


LIVE_VS_BACKTEST_SQL = f"""WITH {_side('backtest', BASE)}, {_side('live', _LIVE)}
SELECT config_id, series_id,
  {', '.join(f'''COALESCE({s}.trades, 0) AS {s}_trades, {s}.accuracy AS {s}_accuracy, COALESCE({s}.total, 0.0) AS {s}_total_pnl_pct,
  {s}.win AS {s}_avg_win_pct, {s}.loss AS {s}_avg_loss_pct, {s}.win / {s}.loss AS {s}_payoff_ratio,
  COALESCE({s}.fall, 0.0) AS {s}_max_drawdown_pct''' for s in ('backtest', 'live'))},
  COALESCE(live.streak, 0)::BIGINT AS live_loss_streak,
  CASE WHEN live.trades IS NULL THEN 'no_trades' WHEN live.accuracy < 0.65 OR live.streak >= 5 THEN 'stop' ELSE 'continue' END AS verdict
FROM (SELECT * FROM backtest_keys UNION SELECT * FROM live_keys)
LEFT JOIN backtest USING (config_id, series_id) LEFT JOIN live USING (config_id, series_id)"""

PORTFOLIO_BACKTEST_SQL = f"""{BASE},
placed AS (
  SELECT *, row_number() OVER (PARTITION BY config_id, ts ORDER BY consensus_level, round(avg_confidence, 9) DESC, series_id) AS place
  FROM ledger WHERE should_trade
),
weeks AS (
  SELECT l.config_id, l.ts, count(*) FILTER (WHERE l.should_trade) AS n_candidates, count(p.place) AS n_taken,
    0.10 * COALESCE(sum(CASE WHEN isfinite(p.pnl_pct) THEN p.pnl_pct END), 0) AS return_pct
  FROM ledger l LEFT JOIN placed p ON p.config_id = l.config_id AND p.ts = l.ts AND p.series_id = l.series_id AND p.place <= 5
  GROUP BY l.config_id, l.ts
),
grown AS (SELECT *, product(1 + return_pct / 100) OVER (PARTITION BY config_id ORDER BY ts) AS equity FROM weeks)
SELECT *, greatest(1.0, max(equity) OVER (PARTITION BY config_id ORDER BY ts)) AS peak_equity FROM grown"""

MONITORING_SQL = {
    "bar_quality_audit": BAR_QUALITY_AUDIT_SQL,
    "weekly_trade_sheet": WEEKLY_TRADE_SHEET_SQL,
    "live_vs_backtest": LIVE_VS_BACKTEST_SQL,
    "portfolio_backtest": PORTFOLIO_BACKTEST_SQL,
}
