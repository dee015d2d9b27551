"""Reference SQL (DuckDB dialect) for the deterministic model-preparation jobs in ``models.py``."""

from __future__ import annotations

from barwise.plans.market_sql import (
    CLEAN_WEEKLY,
    DIRECTION_FEATURES_CTE,
    DIRECTION_NAMES,
    FORECAST_FEATURES_CTE,
    FORECAST_NAMES,
)

CUTOFF = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
TEST_END = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

WINDOW = f"""ranked AS (
  SELECT series_id, ts,
    sum(CASE WHEN ts < {CUTOFF} THEN 1 ELSE 0 END)
      OVER (PARTITION BY series_id ORDER BY ts DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM clean
),
win AS (
  SELECT series_id, ts, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS row_no,
    count(*) OVER (PARTITION BY series_id) AS n
  FROM ranked WHERE ts < {CUTOFF} AND k BETWEEN 2 AND 181
),
splits AS (
  SELECT series_id, ts, row_no::INT AS row_no,
    CASE WHEN row_no <= floor(0.8 * n) THEN 'train' ELSE 'validation' END AS split
  FROM win
)"""

TRAINING_WINDOW_SQL = f"""WITH {CLEAN_WEEKLY}, {WINDOW}
SELECT series_id, ts, 'train' AS split FROM win
UNION ALL
SELECT series_id, ts, 'test' FROM clean WHERE ts >= {CUTOFF} AND ts < {TEST_END}"""

CHRONOLOGICAL_SPLIT_SQL = f"WITH {CLEAN_WEEKLY}, {WINDOW} SELECT series_id, ts, row_no, split FROM splits"

ROBUST_SCALE_SQL = f"""WITH RECURSIVE {CLEAN_WEEKLY}, {WINDOW}, {DIRECTION_FEATURES_CTE},
train AS (
  SELECT f.* FROM feat f JOIN splits s USING (series_id, ts)
  WHERE s.split = 'train' AND {" AND ".join(f"f.{c} IS NOT NULL" for c in DIRECTION_NAMES)}
),
long AS (
  UNPIVOT (SELECT series_id, ts, {", ".join(DIRECTION_NAMES)} FROM train)
  ON {", ".join(DIRECTION_NAMES)} INTO NAME feature VALUE x
)
SELECT series_id, feature, q[1] AS q25, q[2] AS median, q[3] AS q75,
  CASE WHEN q[3] - q[1] = 0 THEN 1.0 ELSE q[3] - q[1] END AS scale
FROM (SELECT series_id, feature, quantile_cont(x, [0.25, 0.5, 0.75]) AS q FROM long GROUP BY series_id, feature)"""

MINMAX_SCALE_SQL = f"""WITH RECURSIVE {CLEAN_WEEKLY}, {FORECAST_FEATURES_CTE},
long AS (
  UNPIVOT (SELECT series_id, ts, {", ".join(FORECAST_NAMES)}, close FROM fclean)
  ON {", ".join(FORECAST_NAMES)}, close INTO NAME feature VALUE x
)
SELECT series_id, feature, min(x) AS col_min, max(x) AS col_max FROM long GROUP BY series_id, feature"""

APPEND_FORECAST_ROW_SQL = f"""WITH RECURSIVE {CLEAN_WEEKLY}, {FORECAST_FEATURES_CTE},
last AS (
  SELECT series_id, max(ts) AS last_ts, arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS last_close
  FROM clean GROUP BY series_id
)
SELECT series_id, ts, close, sma_8, NULL::DOUBLE AS predicted_close_next_week FROM fclean
UNION ALL
SELECT series_id, last_ts + INTERVAL 7 DAY, NULL, NULL, last_close FROM last
WHERE series_id IN (SELECT series_id FROM fclean)"""

MODELS_SQL = {
}
