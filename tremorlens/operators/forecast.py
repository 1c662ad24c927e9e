"""Hourly baseline forecast per article: the views to expect without a quake.

The forecast starts after an article's last observed hour.  It is the mean of the
article's views at the same hour of day over its last ``lookback_days`` days, without
the hours in which the article itself spiked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARTICLE = ["project", "article"]

# An hour is a spike if it lies this many interquartile ranges above the upper quartile.
SPIKE_RANGES = 3.0


def seasonal_forecast(series: DataFrame, horizon: int = 72, lookback_days: int = 28) -> DataFrame:
    """Next ``horizon`` hours of every article in ``series`` (project, article, hour_ts, views).

    ``history_hours`` counts the hours the forecast rests on.  An hour of day
    without such hours gets the article's mean.  Hours without a count are not
    used, and an article that never had one gets no forecast.
    """
    known = series.where("views is not null")
    last = known.groupBy(*ARTICLE).agg(F.max("hour_ts").alias("last_hour"))
    recent = known.join(last, ARTICLE).where(F.col("hour_ts") > F.timestamp_add("DAY", F.lit(-lookback_days), F.col("last_hour")))
    quartiles = recent.groupBy(*ARTICLE).agg(F.percentile_approx("views", [0.25, 0.75]).alias("q"))
    usual = recent.join(quartiles, ARTICLE).where(F.col("views") <= F.col("q")[1] + SPIKE_RANGES * (F.col("q")[1] - F.col("q")[0]))
    hour_of_day = F.hour("hour_ts").alias("hour_of_day")
    profile = usual.groupBy(*ARTICLE, hour_of_day).agg(F.avg("views").alias("hour_mean"))
    overall = usual.groupBy(*ARTICLE, "last_hour").agg(F.avg("views").alias("mean"), F.count(F.lit(1)).alias("history_hours"))
    steps = overall.withColumn("hours_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    steps = steps.withColumn("forecast_hour", F.timestamp_add("HOUR", F.col("hours_ahead"), F.col("last_hour")))
    out = steps.withColumn("hour_of_day", F.hour("forecast_hour")).join(profile, [*ARTICLE, "hour_of_day"], "left")
    return out.select(*ARTICLE, "forecast_hour", "hours_ahead", F.coalesce("hour_mean", "mean").alias("forecast_views"), "history_hours")
