"""Spike classifier: predict from a quake's features whether attention will spike.

Features are known before the response phase: magnitude, depth, magnitude
type, the region named at the end of the place description, the level and
the relative deviation of the baseline attention, and how many quakes the
three days before had and how strong they were.  Attention that earlier quakes
have already raised seldom spikes again.  A random forest is fitted with Spark ML,
since a quiet baseline matters only below some level; a stable hash of the event id
holds out one fifth of the labelled quakes for measuring accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOLDOUT_BUCKETS = 5
RECENT_SECONDS = 72 * 3600


def recent_quakes(events: DataFrame) -> DataFrame:
    """For each hour with a quake: number and greatest magnitude of quakes in the 72 hours before it.

    Quakes are counted per hour first, so the window runs over hours, not quakes.
    """
    hours = events.where("event_time is not null").groupBy(F.date_trunc("hour", "event_time").alias("hour"))
    before = Window.orderBy(F.unix_seconds("hour")).rangeBetween(-RECENT_SECONDS, -1)
    return hours.agg(F.count(F.lit(1)).alias("n"), F.max("magnitude").alias("m")).select(
        "hour", F.sum("n").over(before).alias("recent"), F.max("m").over(before).alias("strongest")
    )


def classifier_features(mart: DataFrame, events: DataFrame, held_out: int = 0) -> DataFrame:
    """One row per mart quake: label, numeric features, categorical features, split.

    ``held_out`` (0 to 4) names the fifth of the quakes that no model learns from.
    """
    region = F.trim(F.element_at(F.split(F.coalesce(F.col("place_description"), F.lit("")), ","), -1))
    joined = mart.join(events.select("event_id", "magnitude_type", "place_description"), "event_id", "left")
    joined = joined.withColumn("hour", F.date_trunc("hour", "event_time")).join(recent_quakes(events), "hour", "left")
    variation = F.try_divide("baseline_stddev_views_per_hour", "baseline_avg_views_per_hour")
    return joined.select(
        "event_id",
        F.col("spike_detected"),
        F.coalesce(F.col("magnitude"), F.lit(0.0)).alias("magnitude_f"),
        F.coalesce(F.col("depth_km"), F.lit(0.0)).alias("depth_f"),
        F.log1p(F.greatest(F.coalesce(F.col("baseline_avg_views_per_hour"), F.lit(0.0)), F.lit(0.0))).alias("baseline_f"),
        F.coalesce(variation, F.lit(0.0)).alias("variation_f"),
        F.log1p(F.coalesce(F.col("recent"), F.lit(0))).alias("recent_f"),
        F.coalesce(F.col("strongest"), F.lit(0.0)).alias("strongest_f"),
        F.coalesce(F.col("magnitude_type"), F.lit("unknown")).alias("magnitude_type_f"),
        F.when(region == "", F.lit("unknown")).otherwise(region).alias("region_f"),
        F.when(F.pmod(F.xxhash64("event_id"), F.lit(HOLDOUT_BUCKETS)) == held_out, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def _pipeline() -> Pipeline:
    idx = StringIndexer(
        inputCols=["magnitude_type_f", "region_f"], outputCols=["mt_idx", "region_idx"], handleInvalid="keep"
    )
    ohe = OneHotEncoder(inputCols=["mt_idx", "region_idx"], outputCols=["mt_vec", "region_vec"], handleInvalid="keep")
    numbers = ["magnitude_f", "depth_f", "baseline_f", "variation_f", "recent_f", "strongest_f"]
    vec = VectorAssembler(inputCols=[*numbers, "mt_vec", "region_vec"], outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=100, maxDepth=4, minInstancesPerNode=5, seed=1)
    return Pipeline(stages=[idx, ohe, vec, forest])


def train_and_score(features: DataFrame) -> DataFrame:
    """Fit on the training split; score every labelled quake.

    Output: event_id, split, spike_detected, spike_probability, predicted_spike.
    """
    labelled = features.filter(F.col("spike_detected").isNotNull()).withColumn(
        "label", F.col("spike_detected").cast("double")
    )
    train = labelled.filter(F.col("split") == "train")
    model = _pipeline().fit(train)
    scored = model.transform(labelled)
    return scored.select(
        "event_id",
        "split",
        "spike_detected",
        vector_to_array("probability")[1].alias("spike_probability"),
        (F.col("prediction") == 1.0).alias("predicted_spike"),
    )


def holdout_accuracy(scored: DataFrame) -> DataFrame:
    """Accuracy per split, next to the accuracy of always predicting the majority class."""
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_spike") == F.col("spike_detected")).cast("double")).alias("accuracy"),
        F.avg(F.col("spike_detected").cast("double")).alias("spike_share"),
    )
