"""Reference SQL (DuckDB dialect) for the weekly indicator, feature and regime jobs.

Each constant is one statement over views named after the tables
(``weekly_bars`` and so on). They restate every formula row by row, with the
EMAs as literal recursions, and serve as an independent check of the Spark
jobs in ``market.py``.
"""

from __future__ import annotations

# ---------------------------------------------------------------- fragments

# NaN becomes null; DuckDB's isnan misses some NaN bit patterns, so keep only
# finite and infinite values instead.
CLEAN_WEEKLY = """clean AS (
  SELECT series_id, ts,
    CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
    CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
    CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
    CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
    CASE WHEN isfinite(volumefrom) OR isinf(volumefrom) THEN volumefrom END AS volumefrom,
    CASE WHEN isfinite(volumeto) OR isinf(volumeto) THEN volumeto END AS volumeto
  FROM (SELECT *, row_number() OVER (PARTITION BY series_id, ts ORDER BY ingest_seq) AS rn__
        FROM weekly_bars) WHERE rn__ = 1
)"""

SERIES_ORDER = "PARTITION BY series_id ORDER BY ts"


def _w(n: int) -> str:
    return f"OVER ({SERIES_ORDER} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _full(expr: str, inputs: list[str], n: int) -> str:
    cond = " AND ".join(f"count({c}) {_w(n)} = {n}" for c in inputs)
    return f"CASE WHEN {cond} THEN {expr} END"


def _d(x: float) -> str:
    return f"{x!r}::DOUBLE"


def _div(a: str, b: str) -> str:
    return f"(({a}) / NULLIF(({b}), 0))"


LAG = f"OVER ({SERIES_ORDER})"


def _ema_cte(name: str, source: str, column: str, specs, signals=()) -> str:
    """A recursive CTE ``name`` computing EMAs of ``column`` over its non-null values.

    specs: (output, span, mode); signals: (output, fast_output, slow_output, span, mode),
    an EMA of ``fast - slow`` over that line's non-null values.
    """
    def ab(span):
        a = 2.0 / (span + 1.0)
        return _d(a), _d(1.0 - a)

    anchor, step, value_new, value_out = [], [], {}, {}
    cols = ["series_id", "ts", "i", "x", "csum"]
    for out, span, mode in specs:
        a, b = ab(span)
        if mode == "adjusted":
            cols += [f"{out}_n", f"{out}_d"]
            anchor += ["x", "1.0::DOUBLE"]
            step += [f"n.x + {b} * r.{out}_n", f"1.0::DOUBLE + {b} * r.{out}_d"]
            value_new[out] = f"((n.x + {b} * r.{out}_n) / (1.0::DOUBLE + {b} * r.{out}_d))"
            value_out[out] = f"({out}_n / {out}_d)"
        else:
            cols += [f"{out}_e"]
            if mode == "recursive":
                anchor += ["x"]
                expr = f"({a} * n.x + {b} * r.{out}_e)"
            else:
                anchor += ["x" if span == 1 else "CAST(NULL AS DOUBLE)"]
                expr = (f"(CASE WHEN n.i < {span} THEN NULL WHEN n.i = {span} THEN (r.csum + n.x) / {span}.0 "
                        f"ELSE {a} * n.x + {b} * r.{out}_e END)")
            step += [expr]
            value_new[out] = expr
            value_out[out] = f"{out}_e"
    anchor_value = {}
    for out, span, mode in specs:
        anchor_value[out] = "x" if (mode != "seeded" or span == 1) else "CAST(NULL AS DOUBLE)"
    for out, fast, slow, span, mode in signals:
        a, b = ab(span)
        line0 = f"({anchor_value[fast]} - {anchor_value[slow]})"
        line = f"({value_new[fast]} - {value_new[slow]})"
        cols += [f"{out}_ln", f"{out}_ls", f"{out}_n", f"{out}_d"]
        anchor += [
            f"CASE WHEN {line0} IS NULL THEN 0 ELSE 1 END",
            f"COALESCE({line0}, 0.0::DOUBLE)",
            f"CASE WHEN {line0} IS NULL THEN NULL ELSE {line0} END" if mode != "seeded" or span == 1
            else "CAST(NULL AS DOUBLE)",
            "CASE WHEN 1 = 1 THEN 1.0::DOUBLE END",
        ]
        ln = f"(r.{out}_ln + CASE WHEN {line} IS NULL THEN 0 ELSE 1 END)"
        ls = f"(r.{out}_ls + COALESCE({line}, 0.0::DOUBLE))"
        if mode == "adjusted":
            num = f"CASE WHEN {line} IS NULL THEN r.{out}_n ELSE {line} + {b} * COALESCE(r.{out}_n, 0.0::DOUBLE) END"
            den = (f"CASE WHEN {line} IS NULL THEN r.{out}_d "
                   f"WHEN r.{out}_n IS NULL THEN 1.0::DOUBLE ELSE 1.0::DOUBLE + {b} * r.{out}_d END")
        elif mode == "recursive":
            num = (f"CASE WHEN {line} IS NULL THEN r.{out}_n WHEN r.{out}_n IS NULL THEN {line} "
                   f"ELSE {a} * {line} + {b} * r.{out}_n END")
            den = "1.0::DOUBLE"
        else:
            num = (f"CASE WHEN {line} IS NULL THEN r.{out}_n WHEN {ln} < {span} THEN NULL "
                   f"WHEN {ln} = {span} THEN {ls} / {span}.0 ELSE {a} * {line} + {b} * r.{out}_n END")
            den = "1.0::DOUBLE"
        step += [ln, ls, num, den]
        value_out[out] = (f"CASE WHEN ({value_out[fast]} - {value_out[slow]}) IS NOT NULL "
                          f"THEN {out}_n / {out}_d END")
    header = ", ".join(cols)
    out_cols = ", ".join(f"{v} AS {k}" for k, v in value_out.items())
    return f"""{name}_in AS (
  SELECT series_id, ts, {column} AS x, row_number() OVER ({SERIES_ORDER}) AS i
  FROM {source} WHERE {column} IS NOT NULL
),
{name}_rec ({header}) AS (
  SELECT series_id, ts, i, x, x, {", ".join(anchor)} FROM {name}_in WHERE i = 1
  UNION ALL
  SELECT n.series_id, n.ts, n.i, n.x, r.csum + n.x, {", ".join(step)}
  FROM {name}_rec r JOIN {name}_in n ON n.series_id = r.series_id AND n.i = r.i + 1
),
{name} AS (SELECT series_id, ts, {out_cols} FROM {name}_rec)"""


def _macd_cte(name: str, sets, mode: str) -> str:
    spans = sorted({n for f, s, _ in sets for n in (f, s)})
    specs = [(f"e{n}", n, mode) for n in spans]
    signals = [(f"sig_{f}_{s}_{g}", f"e{f}", f"e{s}", g, mode) for f, s, g in sets]
    return _ema_cte(name, "clean", "close", specs, signals)


def _macd_columns(name: str, sets) -> str:
    parts = []
    for f, s, g in sets:
        base = f"macd_{f}_{s}_{g}"
        parts += [f"{name}.e{f} - {name}.e{s} AS {base}",
                  f"{name}.sig_{f}_{s}_{g} AS {base}_signal",
                  f"({name}.e{f} - {name}.e{s}) - {name}.sig_{f}_{s}_{g} AS {base}_hist"]
    return ", ".join(parts)


MACD_SETS = ((12, 26, 9), (5, 13, 5), (19, 39, 9))
FIB = ((236, 0.236), (382, 0.382), (500, 0.5), (618, 0.618), (786, 0.786))

PRICE_RATIO_COLS = f"""{_div('close', 'open')} AS close_open_ratio,
  {_div('high', 'low')} AS high_low_ratio,
  {_div('close', f'lag(close) {LAG}')} AS close_prev_close_ratio,
  {_div('volumeto', f'lag(volumeto) {LAG}')} AS volume_prev_volume_ratio,
  {_div('high', 'close')} AS high_close_ratio"""


def _momentum_cols(periods=(5, 10, 20), roc=True) -> str:
    out = []
    for n in periods:
        past = f"lag(close, {n}) {LAG}"
        out.append(f"{_div('close', past)} - 1 AS momentum_{n}")
        if roc:
            out.append(f"{_div(f'close - {past}', past)} AS roc_{n}")
    return ",\n  ".join(out)


DELTA_CTE = f"""deltas AS (
  SELECT *, CASE WHEN row_number() OVER ({SERIES_ORDER}) = 1 THEN 0.0::DOUBLE
                 ELSE close - lag(close) {LAG} END AS delta
  FROM clean
)"""


def _rsi_cols(periods, flat_zero=False, prefix="rsi") -> str:
    out = []
    for n in periods:
        g = _full(f"avg(greatest(delta, 0.0)) {_w(n)}", ["delta"], n)
        lo = _full(f"avg(greatest(-delta, 0.0)) {_w(n)}", ["delta"], n)
        v = f"100.0 * {_div(g, f'{g} + {lo}')}"
        if flat_zero:
            v = f"CASE WHEN ({g}) = 0 AND ({lo}) = 0 THEN 0.0 ELSE {v} END"
        out.append(f"{v} AS {prefix}_{n}")
    return ",\n  ".join(out)


def _bollinger_cols(periods=(13, 21, 34)) -> str:
    out = []
    for n in periods:
        m = _full(f"avg(close) {_w(n)}", ["close"], n)
        sd = _full(f"stddev_samp(close) {_w(n)}", ["close"], n)
        up, lo = f"(({m}) + 2.0 * ({sd}))", f"(({m}) - 2.0 * ({sd}))"
        out += [f"{up} AS bb_{n}_upper", f"{lo} AS bb_{n}_lower",
                f"{_div(f'{up} - {lo}', m)} AS bb_{n}_width",
                f"CASE WHEN ({sd}) <> 0 THEN {_div(f'close - {lo}', f'{up} - {lo}')} END AS bb_{n}_position"]
    return ",\n  ".join(out)


def _williams_cols(periods=(14, 21, 28)) -> str:
    out = []
    for n in periods:
        hh, ll = f"max(high) {_w(n)}", f"min(low) {_w(n)}"
        out.append(f"{_full(f'-100.0 * {_div(f'{hh} - close', f'{hh} - {ll}')}', ['high', 'low'], n)}"
                   f" AS williams_r_{n}")
    return ",\n  ".join(out)


TR_CTE = f"""trs AS (
  SELECT *, greatest(high - low, abs(high - lag(close) {LAG}), abs(low - lag(close) {LAG})) AS tr,
         {_div('close', f'lag(close) {LAG}')} - 1 AS ret
  FROM deltas
)"""


def _atr_cols(periods=(7, 14, 21)) -> str:
    return ",\n  ".join(f"{_full(f'avg(tr) {_w(n)}', ['tr'], n)} AS atr_{n}" for n in periods)


def _vol_cols(periods=(7, 14, 21)) -> str:
    return ",\n  ".join(f"{_full(f'stddev_samp(ret) {_w(n)}', ['ret'], n)} AS volatility_{n}" for n in periods)


VOLUME_COLS = f"""{_div('volumeto', _full(f'avg(volumeto) {_w(5)}', ['volumeto'], 5))} AS volume_ma_ratio_5,
  {_div('volumeto', _full(f'avg(volumeto) {_w(10)}', ['volumeto'], 10))} AS volume_ma_ratio_10,
  {_div(_full(f'stddev_samp(volumeto) {_w(20)}', ['volumeto'], 20), _full(f'avg(volumeto) {_w(20)}', ['volumeto'], 20))} AS volume_std_20"""

VOLUME_RATIO_21 = (f"CASE WHEN volumeto IS NOT NULL THEN volumeto / NULLIF(CASE WHEN avg(volumeto) {_w(21)} = 0 "
                   f"THEN 1.0 ELSE avg(volumeto) {_w(21)} END, 0) END AS volume_ratio_21")

def _exact_avg(c: str, n: int) -> str:
    """Mean summed exactly as decimals, for means that are compared with each other."""
    return f"CAST(avg(CAST({c} AS DECIMAL(38,18))) {_w(n)} AS DOUBLE)"


SIMPLE_REGIME_COLS = f"""(
    (CASE WHEN close > {_full(_exact_avg('close', 20), ['close'], 20)} THEN 5 ELSE 0 END)
  + (CASE WHEN {_full(_exact_avg('close', 20), ['close'], 20)} > {_full(_exact_avg('close', 50), ['close'], 50)} THEN 3 ELSE 0 END)
  + (CASE WHEN {_rsi_cols((14,)).split(' AS ')[0]} > 50 THEN 2 ELSE 0 END)) AS tenths"""


def _keyed(cols: str) -> str:
    return f"series_id, ts, {cols}"


# ---------------------------------------------------------------- statements

PRICE_RATIOS_SQL = f"WITH {CLEAN_WEEKLY} SELECT {_keyed(PRICE_RATIO_COLS)} FROM clean"

MOMENTUM_ROC_SQL = f"WITH {CLEAN_WEEKLY} SELECT {_keyed(_momentum_cols())} FROM clean"

SMA_SQL = f"""WITH {CLEAN_WEEKLY}
SELECT series_id, ts,
  {_full(f'avg(close) {_w(8)}', ['close'], 8)} AS sma_8,
  {_full(f'avg(close) {_w(20)}', ['close'], 20)} AS sma_20,
  {_full(f'avg(close) {_w(50)}', ['close'], 50)} AS sma_50,
  avg(close) {_w(21)} AS ma_21, avg(close) {_w(50)} AS ma_50, avg(close) {_w(100)} AS ma_100
FROM clean"""

EMA_SQL = f"""WITH RECURSIVE {CLEAN_WEEKLY},
{_ema_cte('ema', 'clean', 'close', [('adj', 12, 'adjusted'), ('rec', 12, 'recursive'), ('seed', 12, 'seeded')])}
SELECT c.series_id, c.ts, e.adj AS ema_adjusted, e.rec AS ema_recursive, e.seed AS ema_seeded
FROM clean c LEFT JOIN ema e ON c.series_id = e.series_id AND c.ts = e.ts"""

MACD_SQL = f"""WITH RECURSIVE {CLEAN_WEEKLY},
{_macd_cte('m', MACD_SETS, 'adjusted')}
SELECT c.series_id, c.ts, {_macd_columns('m', MACD_SETS)}
FROM clean c LEFT JOIN m ON c.series_id = m.series_id AND c.ts = m.ts"""

RSI_SQL = f"WITH {CLEAN_WEEKLY}, {DELTA_CTE} SELECT {_keyed(_rsi_cols((7, 14, 21, 28)))} FROM deltas"

BOLLINGER_SQL = f"WITH {CLEAN_WEEKLY} SELECT {_keyed(_bollinger_cols())} FROM clean"

WILLIAMS_R_SQL = f"WITH {CLEAN_WEEKLY} SELECT {_keyed(_williams_cols())} FROM clean"

ATR_SQL = f"WITH {CLEAN_WEEKLY}, {DELTA_CTE}, {TR_CTE} SELECT {_keyed(_atr_cols())} FROM trs"

ROLLING_VOLATILITY_SQL = f"""WITH {CLEAN_WEEKLY}, {DELTA_CTE}, {TR_CTE}
SELECT series_id, ts, volatility_7, volatility_14, volatility_21, volatility_21 * sqrt(252.0) AS annual_volatility_21
FROM (SELECT series_id, ts, {_vol_cols()} FROM trs)"""

VOLUME_STATS_SQL = f"WITH {CLEAN_WEEKLY} SELECT {_keyed(VOLUME_COLS)}, {VOLUME_RATIO_21} FROM clean"

QUANTILE_FLAGS_CTE = f"""vols AS (
  SELECT series_id, ts, {_full(f'stddev_samp(ret) {_w(21)}', ['ret'], 21)} * sqrt(252.0) AS vol FROM trs
),
flags AS (
  SELECT series_id, ts,
    COALESCE(CASE WHEN count(vol) {_w(52)} = 52 THEN vol > quantile_cont(vol, 0.5) {_w(52)} END, false) AS high_vol,
    COALESCE(CASE WHEN count(vol) {_w(52)} = 52 THEN vol < quantile_cont(vol, 0.3) {_w(52)} END, false) AS low_vol
  FROM vols
)"""

ROLLING_QUANTILE_FLAGS_SQL = f"""WITH {CLEAN_WEEKLY}, {DELTA_CTE}, {TR_CTE}, {QUANTILE_FLAGS_CTE}
SELECT series_id, ts, high_vol, low_vol FROM flags"""

TREND_CTE = f"""trend AS (
  SELECT series_id, ts,
    {_div('close', _exact_avg('close', 21))} - 1 AS price_vs_ma_21,
    {_div('close', _exact_avg('close', 50))} - 1 AS price_vs_ma_50,
    {_div('close', _exact_avg('close', 100))} - 1 AS price_vs_ma_100,
    0.5 * sign({_exact_avg('close', 21)} - {_exact_avg('close', 50)})
      + 0.5 * sign({_exact_avg('close', 50)} - {_exact_avg('close', 100)}) AS ma_alignment
  FROM clean
)"""

TREND_ALIGNMENT_SQL = f"WITH {CLEAN_WEEKLY}, {TREND_CTE} SELECT * FROM trend"

FORWARD_LABELS_SQL = f"""WITH {CLEAN_WEEKLY}
SELECT series_id, ts, next_close, {_div('next_close', 'close')} - 1 AS forward_return,
  CASE WHEN next_close IS NULL OR close IS NULL THEN NULL WHEN next_close > close THEN 1 ELSE 0 END AS direction
FROM (SELECT *, lead(close) {LAG} AS next_close FROM clean)"""

FIB_COLS = ",\n  ".join(
    f"CASE WHEN high <> low THEN high - {_d(r)} * (high - low) END AS fib_{name}" for name, r in FIB)

FIBONACCI_LEVELS_SQL = f"WITH {CLEAN_WEEKLY} SELECT {_keyed(FIB_COLS)} FROM clean"

CANDLE_COLS = """abs(close - open) AS candle_body,
  CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN high - greatest(open, close) END AS upper_shadow,
  CASE WHEN open IS NOT NULL AND close IS NOT NULL THEN least(open, close) - low END AS lower_shadow"""

CANDLE_GEOMETRY_SQL = f"WITH {CLEAN_WEEKLY} SELECT {_keyed(CANDLE_COLS)} FROM clean"

DROP_NON_FINITE_SQL = f"""WITH {CLEAN_WEEKLY}
SELECT series_id, ts, open, high, low, close, volumefrom, volumeto FROM clean
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
  AND isfinite(volumefrom) AND isfinite(volumeto)"""

SERIES_COVERAGE_SQL = f"""WITH {CLEAN_WEEKLY}
SELECT series_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS total_weeks,
  (CAST(floor(date_diff('day', min(ts), max(ts)) / 7) AS BIGINT) + 1 - count(*))::BIGINT AS gap_weeks
FROM clean GROUP BY series_id"""

SEQUENCE_WINDOWS_SQL = f"""WITH {CLEAN_WEEKLY}
SELECT series_id, ts,
  [{", ".join(f"lag([open, high, low, close, volumeto], {k}) {LAG}" for k in range(8, 0, -1))}] AS window,
  close AS target_close
FROM clean QUALIFY row_number() {LAG} > 8"""

SIMPLE_REGIME_SCORE_SQL = f"""WITH {CLEAN_WEEKLY}, {DELTA_CTE}
SELECT series_id, ts, tenths / 10.0 AS bull_score, (10 - tenths) / 10.0 AS bear_score,
  (2 * tenths - 10) / 10.0 AS regime_diff
FROM (SELECT series_id, ts, {SIMPLE_REGIME_COLS} FROM deltas)"""

REGIME_INPUTS = f"""{DELTA_CTE}, {TR_CTE}, {QUANTILE_FLAGS_CTE}, {TREND_CTE},
{_macd_cte('rm', ((12, 26, 9),), 'recursive')},
inputs AS (
  SELECT d.series_id, d.ts, d.close, t.price_vs_ma_21, t.price_vs_ma_50, t.price_vs_ma_100, t.ma_alignment,
    f.high_vol, f.low_vol, (rm.e12 - rm.e26) - rm.sig_12_26_9 AS macd_hist,
    {_rsi_cols((14,), flat_zero=True, prefix='rsi').replace(' AS rsi_14', '')} AS rsi_14,
    {_div('d.close', f'lag(d.close, 12) OVER (PARTITION BY d.series_id ORDER BY d.ts)')} - 1 AS momentum_12,
    {_div('d.close', f'lag(d.close, 4) OVER (PARTITION BY d.series_id ORDER BY d.ts)')} - 1 AS momentum_4,
    {_div('d.close', f'lag(d.close) OVER (PARTITION BY d.series_id ORDER BY d.ts)')} - 1 AS ret1,
    {VOLUME_RATIO_21.replace('volumeto', 'd.volumeto')}
  FROM deltas d JOIN trend t USING (series_id, ts) JOIN flags f USING (series_id, ts)
  LEFT JOIN rm USING (series_id, ts)
)"""


def _points_sql(bull: bool) -> str:
    s = "" if bull else "-"
    gt = ">" if bull else "<"
    terms = [
        f"CASE WHEN price_vs_ma_21 {gt} {s}0.05 THEN 10 ELSE 0 END",
        f"CASE WHEN price_vs_ma_50 {gt} {s}0.10 THEN 15 ELSE 0 END",
        f"CASE WHEN price_vs_ma_100 {gt} {s}0.15 THEN 15 ELSE 0 END",
        f"CASE WHEN ma_alignment {'>=' if bull else '<='} {s}0.5 THEN 15 ELSE 0 END",
        f"CASE WHEN rsi_14 {gt} {60 if bull else 40} THEN 10 ELSE 0 END",
        f"CASE WHEN rsi_14 {gt} {70 if bull else 30} THEN 5 ELSE 0 END",
        f"CASE WHEN macd_hist {gt} 0 THEN 10 ELSE 0 END",
        f"CASE WHEN momentum_12 {gt} {s}0.2 THEN 10 ELSE 0 END",
        f"CASE WHEN high_vol AND momentum_4 {gt} 0 THEN 5 ELSE 0 END",
        "CASE WHEN low_vol THEN -5 ELSE 0 END",
        f"CASE WHEN volume_ratio_21 > 1.5 AND ret1 {gt} 0 THEN 10 ELSE 0 END",
    ]
    return "least(greatest(" + " + ".join(terms) + ", 0), 100) / 100.0"


SCORES_CTE = f"""scores AS (
  SELECT series_id, ts, close, {_points_sql(True)} AS bull_score, {_points_sql(False)} AS bear_score FROM inputs
),
classified AS (
  SELECT *,
    CASE WHEN bull_score - bear_score > 0.2 AND bull_score > 0.4 THEN 'bull'
         WHEN bear_score - bull_score > 0.2 AND bear_score > 0.4 THEN 'bear' ELSE 'consolidation' END AS regime,
    CASE WHEN bull_score - bear_score > 0.2 AND bull_score > 0.4 THEN bull_score
         WHEN bear_score - bull_score > 0.2 AND bear_score > 0.4 THEN bear_score
         ELSE 1 - abs(bull_score - bear_score) END AS regime_strength,
    lead(close) {LAG} AS next_close
  FROM scores
),
regimes AS (SELECT *, {_div('next_close', 'close')} - 1 AS forward_return FROM classified)"""

REGIME_BASE = f"WITH RECURSIVE {CLEAN_WEEKLY}, {REGIME_INPUTS}, {SCORES_CTE}"

REGIME_SCORES_SQL = f"{REGIME_BASE} SELECT series_id, ts, bull_score, bear_score FROM regimes"

REGIME_CLASSIFY_SQL = f"{REGIME_BASE} SELECT series_id, ts, regime, regime_strength FROM regimes"

REGIME_REPORT_SQL = f"""{REGIME_BASE}
SELECT series_id, ts, close, bull_score, bear_score, regime, regime_strength, forward_return FROM regimes"""

REGIME_DISTRIBUTION_SQL = f"""{REGIME_BASE}
SELECT series_id, regime, count(*) AS n_bars,
  count(*) / sum(count(*)) OVER (PARTITION BY series_id) AS share, avg(regime_strength) AS avg_strength
FROM regimes GROUP BY series_id, regime"""

REGIME_FORWARD_RETURNS_SQL = f"""{REGIME_BASE}
SELECT series_id, regime, 100.0 * avg(forward_return) AS avg_forward_return_pct,
  count(*) FILTER (WHERE next_close > close) / count(*) AS up_probability
FROM regimes GROUP BY series_id, regime"""

CURRENT_REGIME_SQL = f"""{REGIME_BASE}
SELECT series_id, ts, close, regime, regime_strength FROM regimes
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) = 1"""

DASHBOARD_STATUS_SQL = f"""{REGIME_BASE},
cov AS (SELECT series_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS total_weeks FROM clean GROUP BY series_id),
cur AS (SELECT series_id, close, regime, regime_strength FROM regimes
        QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) = 1)
SELECT cov.series_id, start_ts, end_ts, total_weeks, close, regime, regime_strength
FROM cov LEFT JOIN cur USING (series_id)"""

_DIRECTION_NAMES = (
    "close_open_ratio, high_low_ratio, close_prev_close_ratio, volume_prev_volume_ratio, high_close_ratio, "
    "rsi_7, rsi_14, rsi_21, rsi_28, "
    + ", ".join(f"macd_{f}_{s}_{g}, macd_{f}_{s}_{g}_signal, macd_{f}_{s}_{g}_hist" for f, s, g in MACD_SETS) + ", "
    + ", ".join(f"bb_{n}_upper, bb_{n}_lower, bb_{n}_width, bb_{n}_position" for n in (13, 21, 34)) + ", "
    "williams_r_14, williams_r_21, williams_r_28, momentum_5, roc_5, momentum_10, roc_10, momentum_20, roc_20, "
    "volatility_7, atr_7, volatility_14, atr_14, volatility_21, atr_21, "
    "volume_ma_ratio_5, volume_ma_ratio_10, volume_std_20, bull_score, bear_score, regime_diff"
)
DIRECTION_NAMES = [c.strip() for c in _DIRECTION_NAMES.split(",")]

DIRECTION_FEATURES_CTE = f"""{DELTA_CTE}, {TR_CTE},
{_macd_cte('m', MACD_SETS, 'adjusted')},
raw AS (
  SELECT series_id, ts,
    {PRICE_RATIO_COLS},
    {_rsi_cols((7, 14, 21, 28))},
    {_macd_columns('m', MACD_SETS)},
    {_bollinger_cols()},
    {_williams_cols()},
    {_momentum_cols()},
    {_vol_cols()},
    {_atr_cols()},
    {VOLUME_COLS},
    {SIMPLE_REGIME_COLS}
  FROM trs d LEFT JOIN m USING (series_id, ts)
),
feat AS (
  SELECT series_id, ts,
    {", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in DIRECTION_NAMES[:-3])},
    tenths / 10.0 AS bull_score, (10 - tenths) / 10.0 AS bear_score, (2 * tenths - 10) / 10.0 AS regime_diff
  FROM raw
)"""

DIRECTION_FEATURES_SQL = f"""WITH RECURSIVE {CLEAN_WEEKLY}, {DIRECTION_FEATURES_CTE}
SELECT series_id, ts, {", ".join(DIRECTION_NAMES)} FROM feat
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in DIRECTION_NAMES)}"""

BACKFILL_NULLS_SQL = f"""WITH RECURSIVE {CLEAN_WEEKLY}, {DIRECTION_FEATURES_CTE}
SELECT series_id, ts, {", ".join(
    f"COALESCE(first({c} IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts "
    f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0.0) AS {c}" for c in DIRECTION_NAMES)}
FROM feat"""

FORECAST_NAMES = ["sma_8", "ema_8", "bbu", "bbm", "bbl", "macd", "macds", "fib_236", "fib_382", "fib_500",
                  "fib_618", "fib_786", "candle_body", "upper_shadow", "lower_shadow"]

FORECAST_FEATURES_CTE = f"""{_ema_cte('fe', 'clean', 'close', [('ema_8', 8, 'seeded'), ('e6', 6, 'seeded'), ('e13', 13, 'seeded')],
                      [('macds', 'e6', 'e13', 5, 'seeded')])},
fraw AS (
  SELECT series_id, ts, close,
    {_full(f'avg(close) {_w(8)}', ['close'], 8)} AS sma_8, ema_8,
    {_full(f'avg(close) {_w(8)}', ['close'], 8)} + 2.0 * {_full(f'stddev_pop(close) {_w(8)}', ['close'], 8)} AS bbu,
    {_full(f'avg(close) {_w(8)}', ['close'], 8)} AS bbm,
    {_full(f'avg(close) {_w(8)}', ['close'], 8)} - 2.0 * {_full(f'stddev_pop(close) {_w(8)}', ['close'], 8)} AS bbl,
    e6 - e13 AS macd, macds,
    {FIB_COLS},
    {CANDLE_COLS}
  FROM clean LEFT JOIN fe USING (series_id, ts)
),
fclean AS (
  SELECT * FROM fraw WHERE {" AND ".join(f"isfinite({c})" for c in FORECAST_NAMES)}
)"""

FORECAST_FEATURES_SQL = f"""WITH RECURSIVE {CLEAN_WEEKLY}, {FORECAST_FEATURES_CTE}
SELECT series_id, ts, {", ".join(FORECAST_NAMES)} FROM fclean"""

REGIME_TRANSITIONS_SQL = f"""{REGIME_BASE},
seq AS (
  SELECT series_id, ts, regime, lead(regime) OVER ({SERIES_ORDER}) AS next_regime,
    CASE WHEN lag(regime) OVER ({SERIES_ORDER}) IS NOT DISTINCT FROM regime THEN 0 ELSE 1 END AS new_run
  FROM regimes
),
numbered AS (
  SELECT *, sum(new_run) OVER ({SERIES_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no FROM seq
),
run_stats AS (
  SELECT series_id, regime, count(*) AS n_runs, avg(run_len) AS mean_run_length
  FROM (SELECT series_id, run_no, regime, count(*) AS run_len FROM numbered GROUP BY series_id, run_no, regime)
  GROUP BY series_id, regime
),
trans AS (
  SELECT series_id, regime AS from_regime, next_regime AS to_regime, count(*) AS n_transitions
  FROM numbered WHERE next_regime IS NOT NULL GROUP BY series_id, regime, next_regime
)
SELECT t.series_id, t.from_regime, t.to_regime, t.n_transitions,
  t.n_transitions / sum(t.n_transitions) OVER (PARTITION BY t.series_id, t.from_regime) AS transition_share,
  r.n_runs, r.mean_run_length
FROM trans t JOIN run_stats r ON r.series_id = t.series_id AND r.regime = t.from_regime"""

# Which job each statement checks.
MARKET_SQL = {
    "price_ratios": PRICE_RATIOS_SQL,
    "momentum_roc": MOMENTUM_ROC_SQL,
    "sma": SMA_SQL,
    "ema": EMA_SQL,
    "macd": MACD_SQL,
    "rsi": RSI_SQL,
    "bollinger": BOLLINGER_SQL,
    "williams_r": WILLIAMS_R_SQL,
    "atr": ATR_SQL,
    "rolling_volatility": ROLLING_VOLATILITY_SQL,
    "volume_stats": VOLUME_STATS_SQL,
    "rolling_quantile_flags": ROLLING_QUANTILE_FLAGS_SQL,
    "trend_alignment": TREND_ALIGNMENT_SQL,
    "forward_labels": FORWARD_LABELS_SQL,
    "fibonacci_levels": FIBONACCI_LEVELS_SQL,
    "candle_geometry": CANDLE_GEOMETRY_SQL,
    "drop_non_finite": DROP_NON_FINITE_SQL,
    "series_coverage": SERIES_COVERAGE_SQL,
    "sequence_windows": SEQUENCE_WINDOWS_SQL,
    "simple_regime_score": SIMPLE_REGIME_SCORE_SQL,
    "regime_scores": REGIME_SCORES_SQL,
    "regime_classify": REGIME_CLASSIFY_SQL,
    "regime_distribution": REGIME_DISTRIBUTION_SQL,
    "regime_forward_returns": REGIME_FORWARD_RETURNS_SQL,
    "current_regime": CURRENT_REGIME_SQL,
    "dashboard_status": DASHBOARD_STATUS_SQL,
    "regime_report": REGIME_REPORT_SQL,
    "direction_features": DIRECTION_FEATURES_SQL,
    "backfill_nulls": BACKFILL_NULLS_SQL,
    "forecast_features": FORECAST_FEATURES_SQL,
    "regime_transitions": REGIME_TRANSITIONS_SQL,
}


RECENT_BARS_SQL = f"""{REGIME_BASE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS rk FROM regimes)
SELECT series_id,
  list({{'ts': ts, 'close': close, 'high': high, 'low': low}} ORDER BY ts) AS bars,
  list({{'ts': ts, 'regime': regime, 'regime_strength': regime_strength}} ORDER BY ts)
    FILTER (WHERE rk <= 10) AS last_regimes
FROM (SELECT r.series_id, r.ts, r.close, c.high, c.low, r.regime, r.regime_strength, r.rk
      FROM ranked r JOIN clean c USING (series_id, ts)) WHERE rk <= 52 GROUP BY series_id"""

MARKET_SQL["recent_bars"] = RECENT_BARS_SQL
