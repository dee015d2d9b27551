"""Reference SQL (DuckDB dialect) for the ingest jobs in ``ingest.py``."""

from __future__ import annotations

BAR_FIELDS = ("open", "high", "low", "close", "volumefrom", "volumeto")

_RECORD_COLS = ", ".join(f"json_extract_string(e, '$.{c}')::DOUBLE AS {c}" for c in BAR_FIELDS)

PAGE_RECORDS = f"""usable AS (
  SELECT page_id, series_id, fetched_at, http_status, payload FROM bar_pages
  WHERE json_valid(payload) AND json_type(payload, '$.Data.Data') = 'ARRAY'
),
elements AS (
  SELECT page_id, series_id, fetched_at, http_status, unnest(json_extract(payload, '$.Data.Data[*]')) AS e
  FROM usable
),
records AS (
  SELECT page_id, series_id, fetched_at, http_status,
    to_timestamp(json_extract_string(e, '$.time')::BIGINT) AS ts, {_RECORD_COLS}
  FROM elements WHERE json_extract_string(e, '$.time') IS NOT NULL
)"""

PARSE_BAR_PAGES_SQL = f"""WITH {PAGE_RECORDS}
SELECT page_id, series_id, ts, open, high, low, close, volumefrom, volumeto FROM records"""

QUARANTINE_BAD_PAGES_SQL = """SELECT page_id, series_id,
  CASE WHEN NOT json_valid(payload) THEN 'invalid_json'
       WHEN http_status <> 200 THEN 'http_error'
       WHEN json_type(payload, '$.Data.Data') IS DISTINCT FROM 'ARRAY'
         OR json_array_length(payload, '$.Data.Data') = 0 THEN 'no_data' END AS reason,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.Data.Data') = 'ARRAY'
       THEN json_array_length(payload, '$.Data.Data') ELSE 0 END::INT AS n_records
FROM bar_pages
WHERE NOT json_valid(payload) OR http_status <> 200
   OR json_type(payload, '$.Data.Data') IS DISTINCT FROM 'ARRAY' OR json_array_length(payload, '$.Data.Data') = 0"""

STORED = """stored AS (
  SELECT * FROM hourly_bars
  QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY ingest_seq) = 1
)"""

MERGE_DEDUP_BARS_SQL = f"""WITH {STORED}
SELECT series_id, ts, open, high, low, close, volumefrom, volumeto, ingest_seq, source FROM stored"""

FIRST_PAGE_RECORD = """first_page AS (
  SELECT * FROM records WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY fetched_at, page_id) = 1
)"""

COLLECT_HOURLY_BARS_SQL = f"""WITH {STORED}, {PAGE_RECORDS}, {FIRST_PAGE_RECORD}
SELECT series_id, ts, open, high, low, close, volumefrom, volumeto, ingest_seq FROM stored
UNION ALL
SELECT p.series_id, p.ts, p.open, p.high, p.low, p.close, p.volumefrom, p.volumeto, NULL::BIGINT
FROM first_page p ANTI JOIN stored s USING (series_id, ts)"""

APPEND_NEW_BARS_SQL = f"""WITH {STORED}, {PAGE_RECORDS}, {FIRST_PAGE_RECORD}
SELECT p.page_id, p.series_id, p.ts, p.open, p.high, p.low, p.close, p.volumefrom, p.volumeto
FROM first_page p ANTI JOIN stored s USING (series_id, ts)"""

BACKFILL_RANGES_SQL = """WITH last AS (
  SELECT series_id, max(ts) AS last_ts FROM hourly_bars GROUP BY series_id
  HAVING max(ts) < TIMESTAMPTZ '2026-06-29 00:00:00+00'
),
pages AS (
  SELECT series_id, last_ts, unnest(range(1, CAST(ceil(
    epoch(TIMESTAMPTZ '2026-06-29 00:00:00+00' - last_ts) / (2000 * 3600.0)) AS BIGINT) + 1)) AS page_no
  FROM last
),
ends AS (
  SELECT series_id, last_ts, page_no,
    least(last_ts + to_hours(2000 * page_no), TIMESTAMPTZ '2026-06-29 00:00:00+00') AS page_end FROM pages
)
SELECT series_id, page_no::INT AS page_no, greatest(page_end - to_hours(2000), last_ts) AS page_start, page_end
FROM ends"""

CLEAN_HOURLY = """clean_h AS (
  SELECT series_id, ts,
    CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
    CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
    CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
    CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
    CASE WHEN isfinite(volumefrom) OR isinf(volumefrom) THEN volumefrom END AS volumefrom,
    CASE WHEN isfinite(volumeto) OR isinf(volumeto) THEN volumeto END AS volumeto
  FROM hourly_bars
  QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY ingest_seq) = 1
)"""

BUILD_WEEKLY_BARS_SQL = f"""WITH {CLEAN_HOURLY}
SELECT series_id, time_bucket(INTERVAL 7 DAY, ts, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS ts,
  arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
  arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
  COALESCE(sum(volumefrom), 0.0) AS volumefrom, COALESCE(sum(volumeto), 0.0) AS volumeto, count(*) AS n_bars
FROM clean_h GROUP BY ALL"""

TICK_OHLCV_BARS_SQL = """WITH trades AS (
  SELECT DISTINCT ON (trade_id) * FROM trade_ticks WHERE price IS NOT NULL AND isfinite(price)
)
SELECT series_id, time_bucket(INTERVAL 1 HOUR, ts) AS ts,
  arg_min(price, (epoch_us(ts), trade_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (epoch_us(ts), trade_id)) AS close,
  count(*)::DOUBLE AS volumefrom, sum(price) AS volumeto
FROM trades GROUP BY ALL"""

WRITE_BAR_TABLES_SQL = """SELECT 'hourly' AS table_name, series_id, count(*) AS n_rows, min(ts) AS min_ts, max(ts) AS max_ts
FROM (SELECT DISTINCT series_id, ts FROM hourly_bars) GROUP BY series_id
UNION ALL
SELECT 'weekly', series_id, count(*), min(ts), max(ts)
FROM (SELECT DISTINCT series_id, ts FROM weekly_bars) GROUP BY series_id"""

BAR_CSV_ROUND_TRIP_SQL = """SELECT layout, series_id, count(*) AS n_rows, min(ts) AS min_ts, max(ts) AS max_ts
FROM (SELECT DISTINCT series_id, ts FROM weekly_bars)
CROSS JOIN (VALUES ('epoch'), ('iso_offset'), ('iso_naive')) AS layouts(layout)
GROUP BY layout, series_id"""

INGEST_SQL = {
}
