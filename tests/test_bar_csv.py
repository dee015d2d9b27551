"""Reading bar CSV files of every time layout, written by hand here, into UTC bars."""

from __future__ import annotations

import datetime as dt

import pytest

from barwise.sources.bar_csv import bar_csv_time_column, read_bar_csv, write_bar_csv

UTC_MONDAY = dt.datetime(2025, 1, 6)


def write_text(folder, text):
    folder.mkdir()
    (folder / "part-0.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_time_column_choice():
    assert bar_csv_time_column(["timestamp", "open", "time"]) == "time"
    assert bar_csv_time_column(["series_id", "date", "timestamp"]) == "timestamp"
    assert bar_csv_time_column(["series_id", "date", "close"]) == "date"
    assert bar_csv_time_column(["Unnamed: 0", "open"]) == "Unnamed: 0"


def test_zoned_times_convert_and_naive_times_are_utc(spark, tmp_path):
    path = write_text(
        tmp_path / "zoned",
        "timestamp,series_id,open,high,low,close,volumefrom,volumeto\n"
        "2025-01-06 00:00:00+00:00,A,1.0,2.0,0.5,1.5,10,100\n"
        "2025-01-06 02:00:00+02:00,A,1.5,2.5,1.0,2.0,,\n"  # the same instant, written in another zone
        "2025-01-13T00:00:00Z,A,NaN,Infinity,-Infinity,abc,1,1\n"
        "not a time,A,1,1,1,1,1,1\n",
    )
    rows = read_bar_csv(spark, path).orderBy("close").collect()
    by_close = {r.close: r for r in rows}
    assert by_close[1.5].ts == UTC_MONDAY and by_close[2.0].ts == UTC_MONDAY
    assert by_close[2.0].volumefrom is None
    odd = [r for r in rows if r.close is None]  # "abc" is not a number: null, not a text column
    assert len(odd) == 1 and odd[0].ts == UTC_MONDAY + dt.timedelta(weeks=1)
    assert odd[0].open != odd[0].open and odd[0].high == float("inf") and odd[0].low == float("-inf")
    assert [r.ts for r in rows if r.close == 1.0] == [None]  # an unreadable time is kept as null


def test_first_column_time_and_series_from_argument(spark, tmp_path):
    path = write_text(
        tmp_path / "single",
        "when,open,high,low,close,volumefrom,volumeto\n2025-01-06 00:00:00,1,2,0.5,1.5,10,100\n",
    )
    row = read_bar_csv(spark, path, series_id="BTC-USD").collect()[0]
    assert row.series_id == "BTC-USD" and row.ts == UTC_MONDAY and row.close == 1.5
    with pytest.raises(ValueError):
        read_bar_csv(spark, path)


@pytest.mark.parametrize("layout", ["epoch", "iso_offset", "iso_naive"])
def test_written_layouts_read_back_unchanged(spark, tmp_path, layout):
    values = [(0.1, 1e-300, -0.0, 123456789.123456789, 7.0, None), (float("nan"), 1.0, 2.0, 3.0, 4.0, 5.0)]
    bars = spark.createDataFrame(
        [("S", UTC_MONDAY + dt.timedelta(weeks=i), *v) for i, v in enumerate(values)],
        "series_id string, ts timestamp, open double, high double, low double, close double, "
        "volumefrom double, volumeto double",
    )
    write_bar_csv(bars, str(tmp_path / layout), layout)
    back = read_bar_csv(spark, str(tmp_path / layout)).orderBy("ts").collect()
    assert [r.ts for r in back] == [UTC_MONDAY, UTC_MONDAY + dt.timedelta(weeks=1)]
    assert back[0].open == 0.1 and back[0].high == 1e-300 and back[0].close == 123456789.123456789
    assert str(back[0].low) == "-0.0" and back[0].volumeto is None and back[1].open != back[1].open
