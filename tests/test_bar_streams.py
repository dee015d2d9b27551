"""The bar streams: stored trades are hashed, not sorted, and bars are built with adaptive plans."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from barwise.streaming import bars


def test_trades_are_kept_once_by_hashing_and_bars_built_adaptively(spark, tmp_path, capsys):
    # made-up trades of two series, every third delivered twice and one a month late
    copies = F.explode(F.sequence(F.lit(0), (F.col("id") % 3 == 0).cast("int")))
    trades = spark.range(300).select("id", copies.alias("copy")).select(
        F.col("id").alias("trade_id"), F.concat(F.lit("S"), F.col("id") % 2).alias("series_id"),
        F.timestamp_seconds(F.when(F.col("id") == 299, 0).otherwise(2_600_000 + 60 * F.col("id"))).alias("ts"),
        (100.0 + F.col("id")).alias("price"), F.lit(1.0).alias("qty"), F.when(F.col("id") % 5 > 0, "buy").alias("side"),
        F.timestamp_seconds(2_600_000 + 60 * F.col("id") + F.col("copy")).alias("received_at"))
    bars.TRADES.first(trades).explain()
    assert "SortAggregate" not in capsys.readouterr().out
    planned = []

    def build(rows):
        planned.append(rows.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return bars.TRADES.build(rows)

    kind, root = replace(bars.TRADES, build=build), str(tmp_path)
    for part in (0, 1):
        trades.where(F.col("trade_id") >= 150 if part else F.col("trade_id") < 150).write.parquet(f"{root}/landing/slice={part}")
        stream = spark.readStream.schema(trades.schema).option("recursiveFileLookup", "true").parquet(f"{root}/landing")
        bars.bar_stream_job(stream, root, f"{root}/checkpoint", kind)
    bars.repair(trades, root, kind)
    assert planned and set(planned) == {"true"}
    kept = bars.kept_rows(spark, root, kind).select(trades.columns).collect()
    first = trades.where(F.second("received_at") % 10 == 0).collect()
    assert sorted(kept, key=lambda r: r.trade_id) == sorted(first, key=lambda r: r.trade_id) and len(kept) == 300
    built = spark.read.parquet(f"{root}/bars").drop("part")
    assert sorted(map(str, built.collect())) == sorted(map(str, bars.TRADES.build(trades).select(built.columns).collect()))


def test_copies_that_arrive_later_are_not_stored_again(spark, tmp_path):
    root = str(tmp_path)  # made-up trades, all of them delivered twice
    trades = spark.range(20).select(
        F.col("id").alias("trade_id"), F.lit("S").alias("series_id"), F.timestamp_seconds(2_600_000 + F.col("id")).alias("ts"),
        F.lit(1.0).alias("price"), F.lit(1.0).alias("qty"), F.lit("buy").alias("side"), F.timestamp_seconds(2_600_100 + F.col("id")).alias("received_at"))
    for delivery in (0, 1):
        trades.write.parquet(f"{root}/landing/slice={delivery}")
        stream = spark.readStream.schema(trades.schema).option("recursiveFileLookup", "true").parquet(f"{root}/landing")
        bars.bar_stream_job(stream, root, f"{root}/checkpoint", bars.TRADES)
    assert spark.read.parquet(f"{root}/rows").count() == 20
