"""Bar tables exchanged as CSV files: writing them and reading them back in UTC.

Bar CSV files come in three time layouts: epoch seconds in a ``time``
column, date-times with a UTC offset in a ``timestamp`` column, and naive
date-times in a ``date`` column; files from elsewhere may also carry the time
as their first column under another name. The reader picks the time column
from the header, so one reader serves every layout. Naive date-times are taken
as UTC and zoned ones are converted to UTC. Times are written to the second,
which bar times are.

Prices and volumes are written with the shortest text that reads back as the
same double, and NaN, infinities and nulls survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from barwise.functions.columns import BAR_COLUMNS, SERIES, TS
from barwise.sources.tables import use_utc

# Time layouts of bar CSV files: layout name -> name of the time column.
TIME_COLUMNS = {"epoch": "time", "iso_offset": "timestamp", "iso_naive": "date"}
# Column names tried in turn when choosing the time column of a file.
TIME_COLUMN_PREFERENCE = ("time", "timestamp", "date")


def write_bar_csv(bars: DataFrame, path: str, layout: str = "iso_offset") -> None:
    """Write ``series_id``, ``ts`` and the six bar values as CSV, time first.

    ``layout`` is one of ``TIME_COLUMNS``. The folder at ``path`` is replaced.
    """
    use_utc(bars.sparkSession)
    name = TIME_COLUMNS[layout]
    ts = F.col(TS)
    if layout == "epoch":
        time = F.unix_seconds(ts)
    elif layout == "iso_offset":
        time = F.date_format(ts, "yyyy-MM-dd HH:mm:ssxxx")
    else:
        time = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    out = bars.select(time.alias(name), SERIES, *BAR_COLUMNS)
    out.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


def bar_csv_time_column(columns: list[str]) -> str:
    """``time`` (epoch seconds) if present, else ``timestamp``, else ``date``, else the first column."""
    for name in TIME_COLUMN_PREFERENCE:
        if name in columns:
            return name
    return columns[0]


def utc_time(value: Column, epoch: bool) -> Column:
    """A bar time as a UTC timestamp: epoch seconds, or a date-time string.

    Strings without an offset are read in the session time zone, which the
    reader sets to UTC; strings with one are converted. Unreadable times give
    null rather than failing the job.
    """
    if epoch:
        return F.timestamp_seconds(value)
    return F.try_to_timestamp(value)


def read_bar_csv(spark: SparkSession, path: str, series_id: str | None = None) -> DataFrame:
    """Read a bar CSV file set of any layout as ``series_id``, ``ts`` and the six bar values.

    Only the header line is read to choose the time column; the data is then
    scanned once with an explicit schema, so a value that is not a number
    reads as null instead of turning its column into text. Files of a single
    series without a ``series_id`` column take ``series_id`` from the argument.
    """
    use_utc(spark)
    columns = spark.read.option("header", True).csv(path).columns
    time_col = bar_csv_time_column(columns)
    epoch = time_col == "time"

    def field(name: str) -> StructField:
        if name == time_col:
            return StructField(name, LongType() if epoch else StringType())
        if name in BAR_COLUMNS:
            return StructField(name, DoubleType())
        return StructField(name, StringType())

    schema = StructType([field(c) for c in columns])
    raw = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
    if SERIES in columns:
        series = F.col(SERIES)
    elif series_id is not None:
        series = F.lit(series_id)
    else:
        raise ValueError(f"{path} has no {SERIES} column; pass the series_id of its bars")
    return raw.select(series.alias(SERIES), utc_time(F.col(time_col), epoch).alias(TS), *BAR_COLUMNS)
