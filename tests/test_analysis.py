"""Analyses: approximate summaries within their stated error, groups, fits, forecasts."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np

from tests import pyref
from tremorlens.jobs import analysis, common, dumps
from tremorlens.jobs.attention import spike_mart
from tremorlens.operators import analysis as ops
from tremorlens.operators import approx, forecast, learning
from tremorlens.sources.landed import read_table


def _parsed_python(spark, root):
    lines = [(r.file_name, bytes(r.line)) for r in read_table(spark, root, "dump_lines").collect()]
    return pyref.dump_parse_rows(lines)


def test_distinct_titles_within_five_percent(spark, sf01):
    exact = defaultdict(set)
    for name, project, article, views, day, hour in _parsed_python(spark, sf01):
        exact[(day, hour)].add((project, article))
    got = {(r.date, r.hour): r.distinct_titles_estimate for r in analysis.approx_distinct_titles_per_dump_hour(spark, sf01).collect()}
    assert set(got) == set(exact)
    for key, titles in exact.items():
        assert abs(got[key] - len(titles)) <= 0.05 * len(titles), key


def test_quantiles_within_rank_error(spark, sf01):
    rows = read_table(spark, sf01, "pageview_pulls").filter("agent = 'user' AND views IS NOT NULL").select("project", "article", "views").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.project, r.article)].append(r.views)
    got = {(r.project, r.article): r for r in analysis.approx_hourly_view_quantiles(spark, sf01).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q, v in ((0.5, got[key].median_views), (0.95, got[key].p95_views)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1, (key, q)


def test_heavy_hitters_bounds(spark, sf01):
    sums = defaultdict(int)
    for name, project, article, views, day, hour in _parsed_python(spark, sf01):
        if views >= 0:
            sums[(project, article)] += views
    total = sum(sums.values())
    got = {(r.project, r.article): r.views_estimate for r in analysis.approx_top_dump_titles(spark, sf01).collect()}
    for key, v in sums.items():
        if v >= 0.001 * total:
            assert key in got
        if v < 0.0005 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - sums[key]) <= 0.0005 * total


def _union_find_groups(windows):
    parent = {e: e for e, _, _ in windows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (a, s1, e1) in enumerate(windows):
        for b, s2, e2 in windows[i + 1:]:
            if s1 <= e2 and s2 <= e1:
                parent[find(a)] = find(b)
    members = defaultdict(list)
    for e, s, t in windows:
        members[find(e)].append((e, s, t))
    out = {}
    for group in members.values():
        gid = min(e for e, _, _ in group)
        start = min(s for _, s, _ in group)
        end = max(t for _, _, t in group)
        for e, _, _ in group:
            out[e] = (gid, len(group), start, end)
    return out


def test_overlap_groups_match_union_find(spark):
    # Made-up windows at random starts, plus a hand-made chain of touching ends.
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    windows = []
    for i in range(300):
        start = base + dt.timedelta(hours=rng.randrange(0, 24 * 200))
        windows.append((f"e{i:03d}", start, start + dt.timedelta(hours=144)))
    # Touching ends link; a chain across many days merges.
    windows.append(("t1", base + dt.timedelta(days=400), base + dt.timedelta(days=401)))
    windows.append(("t2", base + dt.timedelta(days=401), base + dt.timedelta(days=402)))
    windows.append(("t3", base + dt.timedelta(days=402, seconds=1), base + dt.timedelta(days=403)))
    df = spark.createDataFrame(windows, "event_id string, window_start timestamp, window_end timestamp")
    got = {r.event_id: (r.group_id, r.group_size, r.group_start, r.group_end) for r in ops.overlap_groups(df).collect()}
    assert got == _union_find_groups(windows)
    assert got["t1"][0] == got["t2"][0] != got["t3"][0]


def test_lagged_correlation_matches_numpy(spark):
    # Made-up hourly quake counts and views that echo them five hours later.
    rng = np.random.default_rng(3)
    hours = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=i) for i in range(400)]
    x = rng.poisson(0.3, len(hours)).astype(float)
    y = rng.poisson(50, len(hours)).astype(float) + np.roll(x, 5) * 40
    spine = spark.createDataFrame([(h,) for h in hours], "h timestamp")
    xs = spark.createDataFrame([(h, int(v)) for h, v in zip(hours, x) if v], "h timestamp, x bigint")
    ys = spark.createDataFrame([(h, int(v)) for h, v in zip(hours, y)], "h timestamp, y bigint")
    got = {r.lag_hours: r for r in ops.lagged_correlation(xs, ys, spine, max_lag=10).collect()}
    for lag in range(11):
        n = len(hours) - lag
        expected = np.corrcoef(x[:n], y[lag:lag + n])[0, 1]
        assert got[lag].n_pairs == n
        assert math.isclose(got[lag].correlation, expected, rel_tol=1e-9, abs_tol=1e-12)
    assert max(got.values(), key=lambda r: r.correlation).lag_hours == 5


def test_classifier_beats_majority_on_held_out_quakes(spark):
    # Made-up quakes whose spikes follow magnitude, with a little label noise.
    rng = random.Random(11)
    rows = []
    for i in range(600):
        mag = rng.uniform(1.0, 7.0)
        spike = (mag > 4.0) != (rng.random() < 0.05)
        when = dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i)
        rows.append((f"q{i}", when, mag, rng.uniform(0, 30), rng.uniform(0, 500), rng.uniform(0, 50), spike, "ml", f"{i} km N of X, Region {i % 4}"))
    mart = spark.createDataFrame(
        rows,
        "event_id string, event_time timestamp, magnitude double, depth_km double, baseline_avg_views_per_hour double, "
        "baseline_stddev_views_per_hour double, spike_detected boolean, "
        "magnitude_type string, place_description string",
    )
    feats = learning.classifier_features(mart.drop("magnitude_type", "place_description"), mart)
    scored = learning.train_and_score(feats)
    acc = {r.split: r for r in learning.holdout_accuracy(scored).collect()}
    test = acc["test"]
    majority = max(test.spike_share, 1 - test.spike_share)
    assert test.n > 60
    assert test.accuracy > majority + 0.2
    assert test.accuracy > 0.85


def test_classifier_beats_the_constant_answer_on_landed_quakes(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    mart, events = spike_mart(spark, root).cache(), common.latest(spark, root).cache()
    right = labelled = spikes = 0
    # Every quake is predicted once, by a model that has not seen it.
    for held_out in range(learning.HOLDOUT_BUCKETS):
        scored = learning.train_and_score(learning.classifier_features(mart, events, held_out)).where("split = 'test'").collect()
        right += sum(r.predicted_spike == r.spike_detected for r in scored)
        labelled += len(scored)
        spikes += sum(r.spike_detected for r in scored)
    mart.unpersist()
    events.unpersist()
    assert labelled > 200
    assert right > max(spikes, labelled - spikes)


def test_forecast_follows_hour_of_day_and_skips_spikes(spark):
    # Made-up article whose views follow the hour of day, with one inflated day near the end.
    base = dt.datetime(2024, 3, 1)
    hours = [base + dt.timedelta(hours=i) for i in range(24 * 40)]
    spike = base + dt.timedelta(days=37)
    series = [("en.wikipedia", "A", h, (10 + h.hour) * (100 if 0 <= (h - spike).total_seconds() < 86_400 else 1)) for h in hours]
    series.append(("en.wikipedia", "B", base, None))
    s = spark.createDataFrame(series, "project string, article string, hour_ts timestamp, views bigint")
    out = forecast.seasonal_forecast(s).collect()
    assert {r.forecast_hour for r in out} == {hours[-1] + dt.timedelta(hours=i) for i in range(1, 73)}
    assert len(out) == 72
    assert all(r.forecast_views == 10 + r.forecast_hour.hour for r in out)


def test_forecast_of_a_held_out_week_beats_repeating_the_last_day(spark, data_dir):
    series = analysis.watched_hourly_views(spark, f"{data_dir}/sf0.1").where("views is not null").cache()
    titles = {(r.project, r.article) for r in series.select("project", "article").distinct().collect()}
    ahead = defaultdict(int)
    for r in forecast.seasonal_forecast(series).collect():
        ahead[(r.project, r.article)] += 1
    assert ahead == dict.fromkeys(titles, 72)
    views = {(r.project, r.article, r.hour_ts): r.views for r in series.collect()}
    cut = max(h for _, _, h in views) - dt.timedelta(days=7)
    errors, repeated = [], []
    for r in forecast.seasonal_forecast(series.where(series.hour_ts <= cut), horizon=168).collect():
        title, start = (r.project, r.article), r.forecast_hour - dt.timedelta(hours=r.hours_ahead)
        before = views.get((*title, start + dt.timedelta(hours=(r.hours_ahead - 1) % 24 - 23)))
        actual = views.get((*title, r.forecast_hour))
        if actual is not None and before is not None:
            errors.append(abs(r.forecast_views - actual))
            repeated.append(abs(before - actual))
    assert len(errors) > 100
    assert sum(errors) < sum(repeated)


def test_spike_rate_and_fit_on_mart(spark, sf01):
    bands = analysis.spike_rate_by_magnitude_band(spark, sf01).collect()
    assert sum(r.events for r in bands) == analysis.spike_mart(spark, sf01).count()
    fit = analysis.attention_response_fit(spark, sf01).first()
    corr = analysis.magnitude_attention_correlation(spark, sf01).first()
    assert fit.n == corr.n
    assert math.isclose(fit.r_squared, corr.correlation**2, rel_tol=1e-9)


def test_heavy_hitter_threshold_handles_empty_input(spark):
    empty = spark.createDataFrame([], "project string, article string, views bigint")
    assert approx.heavy_hitters(empty).count() == 0


def test_top_titles_job_runs_on_dump_lines(spark, sf001):
    assert dumps.top_articles_per_dump_hour(spark, sf001).filter("view_rank > 10").count() == 0
