"""Jobs that analyse the spike mart, the hourly series and the dump hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlens.jobs import common
from tremorlens.jobs.attention import spike_mart
from tremorlens.jobs.dumps import _parsed
from tremorlens.operators import analysis, approx
from tremorlens.operators.attention import agent_filter


def spike_rate_by_magnitude_band(spark: SparkSession, root: str) -> DataFrame:
    """Share of quakes followed by a spike, per whole-magnitude band."""
    return analysis.spike_rate_by_band(spike_mart(spark, root))


def magnitude_attention_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of magnitude with the log of the peak ratio over the mart."""
    return analysis.magnitude_log_ratio_correlation(spike_mart(spark, root))


def attention_response_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of log peak ratio on magnitude over the mart."""
    return analysis.log_ratio_fit(spike_mart(spark, root))


def lagged_attention_correlation(spark: SparkSession, root: str, max_lag: int = 72) -> DataFrame:
    """Correlation of hourly quake counts with user pageviews L hours later, L = 0..72."""
    pulls = common.pulls(spark, root, ["hour_ts", "views", "agent"])
    spine = analysis.hour_spine(pulls)
    views = agent_filter(pulls).groupBy(F.col("hour_ts").alias("h")).agg(F.sum("views").alias("y"))
    events = common.latest(spark, root).filter(F.col("event_time").isNotNull())
    quakes = events.groupBy(F.date_trunc("hour", "event_time").alias("h")).agg(F.count(F.lit(1)).alias("x"))
    return analysis.lagged_correlation(quakes, views, spine, max_lag)


def event_window_overlap_groups(spark: SparkSession, root: str) -> DataFrame:
    """Quakes grouped by chains of overlapping analysis windows."""
    return analysis.overlap_groups(common.windows(spark, root))


def approx_distinct_titles_per_dump_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct titles of each hourly dump file (within 5%)."""
    return approx.distinct_titles_per_hour(_parsed(spark, root))


def approx_hourly_view_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of hourly user views per article."""
    return approx.view_quantiles(agent_filter(common.pulls(spark, root, ["project", "article", "views", "agent"])))


def approx_top_dump_titles(spark: SparkSession, root: str, min_share: float = 0.001) -> DataFrame:
    """Titles holding at least 0.1% of all landed dump views."""
    return approx.heavy_hitters(_parsed(spark, root), min_share)


def spike_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Spike predictions for every labelled quake, from a model fitted on four fifths of them."""
    from tremorlens.operators import learning

    features = learning.classifier_features(spike_mart(spark, root), common.latest(spark, root))
    return learning.train_and_score(features)


def watched_hourly_views(spark: SparkSession, root: str) -> DataFrame:
    """User views of each watched article and hour over all kinds of access, from the latest load."""
    from tremorlens.operators.series import series_dedup
    from tremorlens.sources.landed import read_table

    pulls = common.pulls(spark, root, ["project", "article", "hour_ts", "views", "agent", "access", "ingest_time"])
    watched = read_table(spark, root, "watchlist", ["project", "article"])
    rows = pulls.where("agent = 'user' and access = 'all-access'").join(watched, ["project", "article"], "left_semi")
    return series_dedup(rows).select("project", "article", "hour_ts", "views")


def hourly_views_forecast(spark: SparkSession, root: str, horizon: int = 72) -> DataFrame:
    """Next 72 hours of each watched article's user views, as the no-quake baseline."""
    from tremorlens.operators import forecast

    return forecast.seasonal_forecast(watched_hourly_views(spark, root), horizon)
