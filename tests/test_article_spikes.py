"""Spikes per quake and article against the plain form with a row for each quake, article and hour."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from tremorlens.operators.align import windows_join
from tremorlens.operators.article_spikes import article_spikes
from tremorlens.operators.attention import phase_metrics
from tremorlens.operators.events import event_windows

START, HOUR = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), dt.timedelta(hours=1)
KEYS = ["event_id", "project", "article"]
METRICS = ["baseline_avg_views_per_hour", "baseline_stddev_views_per_hour", "peak_hourly_views", "baseline_hours_observed", "response_hours_observed"]


def test_article_spikes_equal_the_plain_form_without_shuffling_it(spark):
    draw = random.Random(5)
    times = [START + draw.randrange(800) * HOUR / 2 for _ in range(60)] + [None]
    quakes = spark.createDataFrame([(f"e{i}", t, 1.0, 1.0) for i, t in enumerate(times)], "event_id string, event_time timestamp, magnitude double, depth_km double")
    # Made-up series: some hours are missing, some views unknown, and those of one article very large.
    views = [("en", f"a{i}", START + h * HOUR / 2, draw.choice([None, 1, 5, 9 * 10 ** (3 * i)])) for i in range(5) for h in range(0, 800, i + 1) if draw.random() < 0.7]
    series = spark.createDataFrame(views, "project string, article string, hour_ts timestamp, total_views bigint")
    windows = event_windows(quakes)
    found = article_spikes(windows, series)
    plain = {tuple(r[c] for c in KEYS): [r[c] for c in METRICS] for r in phase_metrics(windows_join(windows, series), KEYS).collect()}
    rows = found.collect()
    assert len(rows) == len(plain) > 200
    for r in rows:
        mean, deviation, peak, *_ = expected = plain[tuple(r[c] for c in KEYS)]
        assert [r[c] for c in METRICS] == [x if x is None else pytest.approx(x, rel=1e-9) for x in expected]
        threshold = None if deviation is None else mean + 3 * deviation
        assert r["spike_threshold"] == (threshold if threshold is None else pytest.approx(threshold, rel=1e-9))
        assert r["spike_detected"] == (None if threshold is None or peak is None else peak >= threshold)
    # Only hours of articles are shuffled, never rows for each quake and article.
    shuffled = re.findall(r"hashpartitioning\((.*?), \d+\)", found._jdf.queryExecution().executedPlan().toString())
    assert shuffled and not any("event_id" in keys for keys in shuffled)
