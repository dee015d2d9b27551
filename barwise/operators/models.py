"""Training windows, per-series scaling and pooled tree models.

Models are pooled over all series: features are scaled per series with
statistics fitted on that series' training rows only, and every series uses
the same calendar cutoff, so no series trains on another's test period.
Scaling statistics are window aggregates over the series partition, so they
need neither a join nor a second shuffle. The long votes table
``(series_id, ts, model, p_up)`` is what the models hand to the signal
operators.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import SERIES, TS, series_window, utc_instant
from barwise.operators.boosting import BoostedTrees
from barwise.operators.forest import Forest

TRAIN_ROWS = 180
TRAIN_FRACTION = 0.8
DEFAULT_CUTOFF = "2025-01-01"


def with_training_window(bars: DataFrame, cutoff: str = DEFAULT_CUTOFF, n: int = TRAIN_ROWS,
                         train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Mark each bar ``train`` / ``validation`` (the window) or ``test`` (the cutoff's year).

    The anchor is the last bar before ``cutoff``; the window is the ``n`` bars
    before it, the anchor excluded. Inside the window the first
    ``floor(train_fraction * size)`` bars train and the rest validate.
    ``window_split`` keeps the undivided window as ``train``.
    """
    cut = utc_instant(cutoff)
    year = int(cutoff[:4])
    start, end = utc_instant(f"{year}-01-01"), utc_instant(f"{year + 1}-01-01")
    pre = F.col(TS) < cut
    newest = Window.partitionBy(SERIES).orderBy(F.col(TS).desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(SERIES)
    df = bars.withColumns(
        {
            "__k": F.count(F.when(pre, 1)).over(newest),
            "__n_pre": F.count(F.when(pre, 1)).over(whole),
        }
    )
    size = F.least(F.col("__n_pre") - 1, F.lit(n))
    in_window = pre & (F.col("__k") >= 2) & (F.col("__k") <= n + 1)
    row_no = size - F.col("__k") + 2
    n_train = F.floor(F.lit(train_fraction) * size)
    in_test = (F.col(TS) >= start) & (F.col(TS) < end)
    return df.withColumns(
        {
            "row_no": F.when(in_window, row_no).cast("int"),
            "split": F.when(in_window & (row_no <= n_train), "train")
            .when(in_window, "validation")
            .when(in_test, "test"),
            "window_split": F.when(in_window, "train").when(in_test, "test"),
        }
    ).drop("__k", "__n_pre")


def _quantiles(c: str, mask: Column) -> Column:
    return F.percentile(F.when(mask, F.col(c)), [0.25, 0.5, 0.75]).over(Window.partitionBy(SERIES))


def with_robust_scaling(df: DataFrame, features: list[str], fit_mask: Column, prefix: str = "") -> DataFrame:
    """``(x - median) / (q75 - q25)``, 1 in place of a zero range, fitted on ``fit_mask`` rows of each series."""
    df = df.withColumns({f"__q_{c}": _quantiles(c, fit_mask) for c in features})
    scaled = {}
    for c in features:
        q = F.col(f"__q_{c}")
        scale = F.when(q[2] - q[0] == 0, F.lit(1.0)).otherwise(q[2] - q[0])
        scaled[f"{prefix}{c}"] = (F.col(c) - q[1]) / scale
    return df.withColumns(scaled).drop(*[f"__q_{c}" for c in features])


def robust_scale_stats(df: DataFrame, features: list[str]) -> DataFrame:
    """Per series and feature: q25, median, q75 and scale of the given rows."""
    stats = df.groupBy(SERIES).agg(*[F.percentile(c, [0.25, 0.5, 0.75]).alias(c) for c in features])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("q")) for c in features])
    out = stats.select(SERIES, F.inline(rows))
    q = F.col("q")
    return out.select(
        SERIES, "feature", q[0].alias("q25"), q[1].alias("median"), q[2].alias("q75"),
        F.when(q[2] - q[0] == 0, F.lit(1.0)).otherwise(q[2] - q[0]).alias("scale"),
    )


def minmax_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per series and column: minimum and maximum of the given rows."""
    stats = df.groupBy(SERIES).agg(
        *[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c) for c in columns]
    )
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("m")) for c in columns])
    return stats.select(SERIES, F.inline(rows)).select(
        SERIES, "feature", F.col("m.lo").alias("col_min"), F.col("m.hi").alias("col_max")
    )


def with_minmax_scaling(df: DataFrame, columns: list[str], prefix: str = "mm_") -> DataFrame:
    """``(x - min) / (max - min)`` per series, 0 when the range is 0; keeps min and max of each column."""
    whole = Window.partitionBy(SERIES)
    df = df.withColumns({f"__lo_{c}": F.min(c).over(whole) for c in columns} | {f"__hi_{c}": F.max(c).over(whole)
                                                                                for c in columns})
    scaled = {}
    for c in columns:
        rng = F.col(f"__hi_{c}") - F.col(f"__lo_{c}")
        scaled[f"{prefix}{c}"] = F.when(rng == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"__lo_{c}")) / rng)
    return df.withColumns(scaled)


def classifiers(seed: int = 42) -> dict:
    """The three direction classifiers at their full sizes.

    ``boost_a`` and ``boost_b`` are gradient-boosted trees with the two
    boosters' settings (200 trees, step 0.05, depth 7; at least 20 rows per
    leaf, or a minimum leaf weight of 3; row and column sampling 0.8);
    ``forest`` is a 300-tree random forest of depth 15 with 5 rows per leaf
    and square-root feature sampling.
    """
    common = {"featuresCol": "features", "labelCol": "label"}
    return {
        "boost_a": BoostedTrees(maxIter=200, stepSize=0.05, maxDepth=7, minInstancesPerNode=20,
                                subsamplingRate=0.8, featureRate=0.8, seed=seed, **common),
        "boost_b": BoostedTrees(maxIter=200, stepSize=0.05, maxDepth=7, minInstancesPerNode=3,
                                subsamplingRate=0.8, featureRate=0.8, seed=seed + 1, **common),
        "forest": Forest(numTrees=300, maxDepth=15, minInstancesPerNode=5, seed=seed, **common),
    }


def assemble(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip").transform(df)


def votes_from(model_name: str, scored: DataFrame) -> DataFrame:
    """Class, own-class confidence and up-probability from a fitted classifier's output."""
    p_up = vector_to_array("probability")[1]
    return scored.select(
        SERIES, TS, F.lit(model_name).alias("model"), p_up.alias("p_up"),
        F.col("prediction").cast("int").alias("predicted_class"),
        F.greatest(p_up, F.lit(1.0) - p_up).alias("confidence"),
    )


def lag_window_features(df: DataFrame, columns: list[str], steps: int, include_current: bool) -> Column:
    """The ``steps`` previous rows' ``columns`` (or ending at the current row), oldest first, flattened.

    Null when the series has fewer rows; turn into a vector with
    ``array_to_vector`` after filtering those out.
    """
    w = series_window()
    vec = F.array(*[F.col(c) for c in columns])
    offsets = range(steps - 1, -1, -1) if include_current else range(steps, 0, -1)
    return F.flatten(F.array(*[F.lag(vec, k).over(w) if k else vec for k in offsets]))


def close_regressor(seed: int = 42) -> GBTRegressor:
    """Squared-error boosted trees with early stopping on the validation rows."""
    return GBTRegressor(featuresCol="features", labelCol="label", maxIter=100, maxDepth=4, stepSize=0.1,
                        validationIndicatorCol="is_validation", validationTol=0.01, seed=seed)
