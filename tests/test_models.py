"""Model preparation and the classifiers' contract: time order, ranges, a planted signal."""

from __future__ import annotations

import datetime as dt
import random
import threading

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Row
from pyspark.sql import functions as F

from barwise.operators import models as md
from barwise.operators import regime as rg
from barwise.plans.market import clean_weekly
from support import data_dir


def test_training_precedes_validation_precedes_test(spark):
    df = md.with_training_window(clean_weekly(spark, data_dir("sf0.01")))
    spans = df.filter(F.col("split").isNotNull()).groupBy("series_id", "split").agg(
        F.min("ts").alias("lo"), F.max("ts").alias("hi"), F.count(F.lit(1)).alias("n"))
    by = {}
    for r in spans.collect():
        by.setdefault(r.series_id, {})[r.split] = r
    assert by
    for parts in by.values():
        if "train" in parts and "validation" in parts:
            assert parts["train"].hi < parts["validation"].lo
            assert parts["train"].n + parts["validation"].n <= md.TRAIN_ROWS
        if "validation" in parts and "test" in parts:
            assert parts["validation"].hi < parts["test"].lo


def test_robust_scaling_example(spark):
    rows = [Row(series_id="S", ts=dt.datetime(2024, 1, 1) + dt.timedelta(weeks=i), x=float(v), fit=True)
            for i, v in enumerate([1, 2, 3, 10])]
    df = spark.createDataFrame(rows)
    stats = md.robust_scale_stats(df, ["x"]).collect()[0]
    assert (stats.q25, stats.median, stats.q75, stats.scale) == (1.75, 2.5, 4.75, 3.0)
    scaled = md.with_robust_scaling(df, ["x"], F.col("fit"), prefix="s_").orderBy("ts").collect()
    assert [r.s_x for r in scaled] == [(v - 2.5) / 3.0 for v in (1, 2, 3, 10)]


def test_planted_signal_is_learned_and_probabilities_in_range(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        a, b = rnd.uniform(-1, 1), rnd.uniform(-1, 1)
        rows.append(Row(series_id=f"S{i % 4}", ts=dt.datetime(2020, 1, 6) + dt.timedelta(weeks=i // 4),
                        a=a, b=b, label=float(a > 0)))
    df = md.assemble(spark.createDataFrame(rows), ["a", "b"])
    cut = dt.datetime(2021, 6, 1)
    train, test = df.filter(F.col("ts") < cut), df.filter(F.col("ts") >= cut)
    model = GBTClassifier(maxIter=10, maxDepth=2, seed=1).fit(train)
    votes = md.votes_from("planted", model.transform(test)).join(test.select("series_id", "ts", "label"),
                                                                ["series_id", "ts"])
    got = votes.collect()
    assert got and all(0.0 <= r.p_up <= 1.0 and 0.5 <= r.confidence <= 1.0 for r in got)
    hits = sum(int(r.predicted_class == r.label) for r in got)
    assert hits / len(got) > 0.9


def test_trailing_scores_equal_scores_of_a_series_cut_short(spark):
    bars = clean_weekly(spark, data_dir("sf0.01"))
    series = bars.groupBy("series_id").count().orderBy(F.desc("count")).first()[0]
    bars = bars.where(F.col("series_id") == series).cache()
    times = [r.ts for r in bars.select("ts").orderBy("ts").collect()]
    trailing = {r.ts: r for r in rg.trailing_regime_scores(bars).collect()}
    for at in (60, 150, 333, len(times) - 1):
        cut = bars.where(F.col("ts").between(times[max(at - 100, 0)], times[at]))
        last = rg.regime_scores(cut).where(F.col("ts") == times[at]).first()
        assert (trailing[times[at]].bull_score, trailing[times[at]].bear_score) == (last.bull_score, last.bear_score)
