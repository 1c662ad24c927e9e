"""Spike metrics of every article around every quake.

There is a result for nearly every pair of a quake and an article, and each needs up to
145 hours of views.  Quakes are therefore grouped by week, and the hours that a week's
windows cover are gathered once per article.  Running totals over these hours then give the
statistics of all the week's quakes, so no row for a quake, article and hour is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.operators.align import window_hour_buckets

HOUR = 3_600_000_000
WEEK = 168 * HOUR
# Result rows handed back to Spark at a time.
OUTPUT_ROWS = 50_000

SPIKE_SCHEMA = (
    "event_id string, project string, article string, baseline_avg_views_per_hour double, "
    "baseline_stddev_views_per_hour double, peak_hourly_views bigint, spike_threshold double, "
    "spike_detected boolean, baseline_hours_observed bigint, response_hours_observed bigint"
)


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, dtype=values.dtype), np.cumsum(values)])


def _range_max(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Largest of values[start:end] for each pair of bounds, none of them empty."""
    lengths = end - start
    level = np.frexp(lengths.astype(np.float64))[1] - 1
    # Row j holds the largest of each 2**j values in a row.
    table = np.empty((int(level.max()) + 1, len(values)), dtype=values.dtype)
    table[0] = values
    for j in range(1, len(table)):
        half, count = 1 << (j - 1), len(values) - (1 << j) + 1
        np.maximum(table[j - 1, :count], table[j - 1, half : half + count], out=table[j, :count])
    return np.maximum(table[level, start], table[level, end - (1 << level)])


def phase_statistics(hours: np.ndarray, views: np.ndarray, known: np.ndarray, windows: np.ndarray, k: float) -> tuple[np.ndarray, list[pa.Array]]:
    """Which windows have both phases in one article's series, and their metrics.

    ``hours`` are distinct epoch microseconds; ``views`` counts only where ``known``.
    ``windows`` has a row each for the starts, event times and ends.
    """
    order = np.argsort(hours)
    hours, views, known = hours[order], np.where(known, views, 0)[order], known[order]
    start = np.searchsorted(hours, windows[0], "left")
    # Offsets are whole hours cut toward zero, so the baseline ends a full hour before the quake.
    split = np.maximum(np.searchsorted(hours, windows[1] - HOUR, "right"), start)
    end = np.searchsorted(hours, windows[2], "right")
    chosen = np.flatnonzero((split > start) & (end > split))
    if not len(chosen):
        return chosen, []
    start, split, end = start[chosen], split[chosen], end[chosen]
    # Sums of squares are exact: in 64 bits where they fit, else in Python's integers.
    largest = max(int(views.max()), -int(views.min()))
    exact = views if largest * int((split - start).max()) < 3_000_000_000 else views.astype(object)
    counts, sums, squares = (x[split] - x[start] for x in map(_running, (known.astype(np.int64), exact, exact * exact)))
    some, several = counts > 0, counts > 1
    mean = sums.astype(np.float64) / np.maximum(counts, 1)
    variance = (counts * squares - sums * sums) / np.maximum(counts * (counts - 1), 1)
    deviation = np.sqrt(variance.astype(np.float64))
    threshold = mean + k * deviation
    peak = _range_max(np.where(known, views, np.iinfo(np.int64).min), split, end)
    answered = _running(known.astype(np.int64))
    seen = answered[end] > answered[split]
    return chosen, [
        pa.array(mean, mask=~some),
        pa.array(deviation, mask=~several),
        pa.array(peak, mask=~seen),
        pa.array(threshold, mask=~several),
        pa.array(peak >= threshold, mask=~(several & seen)),
        pa.array(split - start, pa.int64()),
        pa.array(end - split, pa.int64()),
    ]


def article_spikes(windows: DataFrame, per_article_hour: DataFrame, k: float = 3.0) -> DataFrame:
    """Spike metrics per (event, project, article) from per-article hourly sums, both phases required.

    ``per_article_hour`` has project, article, hour_ts and total_views, one row per article and hour.
    Only the windows, with one row per quake, are broadcast.
    """
    timed = windows.filter(F.col("event_time").isNotNull()).withColumn("week", F.floor(F.unix_micros("event_time") / F.lit(WEEK)))
    bounds = [F.unix_micros(c).alias(c) for c in ("window_start", "event_time", "window_end")]
    quakes = timed.groupBy("week").agg(F.collect_list(F.struct("event_id", *bounds)).alias("quakes"))
    spans = timed.groupBy(F.col("week").alias("event_id")).agg(
        F.min("event_time").alias("event_time"), F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end")
    )
    weeks = window_hour_buckets(spans).select("_bucket", F.col("event_id").alias("week"))
    hour = F.struct(F.unix_micros("hour_ts").alias("hour"), F.col("total_views").alias("views"))
    series = (
        per_article_hour.withColumn("_bucket", F.date_trunc("hour", "hour_ts"))
        .join(F.broadcast(weeks), "_bucket")
        .groupBy("project", "article", "week")
        .agg(F.collect_list(hour).alias("series"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in SPIKE_SCHEMA.split(", ")]
        for batch in batches:
            held, rows = [], 0
            for i in range(batch.num_rows):
                found, events = batch.column("series")[i].values, batch.column("quakes")[i].values
                views = found.field("views")
                limits = np.stack([events.field(c).to_numpy() for c in ("window_start", "event_time", "window_end")])
                known = views.is_valid().to_numpy(zero_copy_only=False)
                chosen, metrics = phase_statistics(found.field("hour").to_numpy(), views.fill_null(0).to_numpy(), known, limits, k)
                if len(chosen):
                    title = [pa.repeat(batch.column(c)[i], len(chosen)) for c in ("project", "article")]
                    held.append(pa.RecordBatch.from_arrays([events.field("event_id").take(pa.array(chosen)), *title, *metrics], names))
                    rows += len(chosen)
                if held and (rows >= OUTPUT_ROWS or i == batch.num_rows - 1):
                    yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                    held, rows = [], 0

    return series.join(F.broadcast(quakes), "week").select("project", "article", "series", "quakes").mapInArrow(run, SPIKE_SCHEMA)
