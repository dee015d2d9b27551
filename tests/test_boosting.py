"""The boosted trees: few Spark jobs, a planted signal, saved and loaded, and the way for large sets."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from barwise.operators.models import classifiers


def _rows(spark):
    """1,200 made-up rows of four features; the first decides the class but for every tenth row."""
    x = F.array(*[F.rand(seed) for seed in range(4)])
    label = ((F.col("x")[0] > 0.5) != (F.col("id") % 10 == 0)).cast("double")
    return spark.range(0, 1200, 1, 4).withColumn("x", x).select("id", label.alias("label"), array_to_vector("x").alias("features"), "x").localCheckpoint()


def _right(model, rows):
    expected = (F.col("x")[0] > 0.5).cast("double")
    return model.transform(rows).agg(F.avg((F.col("prediction") == expected).cast("double"))).first()[0]


def test_a_full_size_model_takes_few_jobs_and_survives_saving(spark, tmp_path):
    rows, group = _rows(spark), "boosted fit"
    spark.sparkContext.setJobGroup(group, group)
    try:
        model = classifiers()["boost_a"].fit(rows.where("id < 800"))
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 20
    new = rows.where("id >= 800")
    assert _right(model, new) > 0.85
    PipelineModel([model]).save(str(tmp_path / "model"))
    p = vector_to_array("probability")[1].alias("p")
    loaded = PipelineModel.load(str(tmp_path / "model")).transform(new).select("id", p).collect()
    assert sorted(loaded) == sorted(model.transform(new).select("id", p).collect()) and all(0 < r.p < 1 for r in loaded)
