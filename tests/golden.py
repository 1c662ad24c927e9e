"""Small hand-built raw tables with hand-derived expected spike metrics.

All rows are made up for the tests.  Six quakes with non-overlapping
windows exercise the boundary cases of the mart: a threshold reached with
equality, offsets truncated toward zero, a single baseline hour, a zero
mean and variance, missing phases, and both inclusive window ends.
"""

from __future__ import annotations

import datetime as dt

T = dt.datetime

QUAKE_SCHEMA = (
    "event_id string, event_time timestamp, updated_time timestamp, ingest_time timestamp, latitude double, "
    "longitude double, depth_km double, magnitude double, magnitude_type string, place_description string, "
    "status string, raw_payload string"
)
PULL_SCHEMA = (
    "project string, article string, hour_ts timestamp, views bigint, agent string, access string, "
    "ingest_time timestamp, request_params string, response_complete boolean, raw_payload string"
)

EVENT_TIMES = {
    "A": T(2019, 7, 6, 3, 19, 53),
    "B": T(2019, 8, 1, 12),
    "C": T(2019, 9, 1, 12),
    "D": T(2019, 10, 1, 12),
    "E": T(2019, 11, 1, 12),
    "F": T(2019, 12, 1, 12),
}

# (event, hour, views, agent, article)
SERIES = [
    ("A", T(2019, 7, 6, 0), 90, "user", "a1"),
    ("A", T(2019, 7, 6, 1), 100, "user", "a1"),
    ("A", T(2019, 7, 6, 2), 110, "user", "a1"),
    ("A", T(2019, 7, 6, 3), 105, "user", "a1"),
    ("A", T(2019, 7, 6, 4), 130, "user", "a1"),
    ("A", T(2019, 7, 6, 5), 300, "user", "a1"),
    ("A", T(2019, 7, 6, 5), 200, "user", "a2"),
    ("A", T(2019, 7, 6, 5), 9999, "spider", "a1"),
    ("A", T(2019, 7, 6, 6), 80, "user", "a1"),
    ("B", T(2019, 8, 1, 11), 10, "user", "b"),
    ("B", T(2019, 8, 1, 12), 50, "user", "b"),
    ("C", T(2019, 9, 1, 10), 0, "user", "c"),
    ("C", T(2019, 9, 1, 11), 0, "user", "c"),
    ("C", T(2019, 9, 1, 12), 0, "user", "c"),
    ("D", T(2019, 10, 1, 13), 7, "user", "d"),
    ("E", T(2019, 10, 29, 11), 999, "user", "e"),
    ("E", T(2019, 10, 29, 12), 10, "user", "e"),
    ("E", T(2019, 11, 1, 11), 30, "user", "e"),
    ("E", T(2019, 11, 4, 12), 25, "user", "e"),
    ("E", T(2019, 11, 4, 13), 999, "user", "e"),
    ("F", T(2019, 12, 1, 11), 7, "user", "f"),
]

# Expected mart values per event (D and F have a missing phase and no row).
EXPECTED = {
    "A": dict(
        baseline_avg_views_per_hour=100.0, baseline_stddev_views_per_hour=10.0, baseline_total_views=300,
        post_event_total_views=815, peak_hourly_views=500, peak_hours_from_event=0, peak_to_baseline_ratio=5.0,
        spike_threshold=130.0, hours_above_threshold=2, spike_area_above_baseline=435.0, spike_detected=True,
        baseline_hours_observed=3, response_hours_observed=4, data_completeness_flag=False,
    ),
    "B": dict(
        baseline_avg_views_per_hour=10.0, baseline_stddev_views_per_hour=None, baseline_total_views=10,
        post_event_total_views=50, peak_hourly_views=50, peak_hours_from_event=0, peak_to_baseline_ratio=5.0,
        spike_threshold=None, hours_above_threshold=0, spike_area_above_baseline=40.0, spike_detected=None,
        baseline_hours_observed=1, response_hours_observed=1, data_completeness_flag=False,
    ),
    "C": dict(
        baseline_avg_views_per_hour=0.0, baseline_stddev_views_per_hour=0.0, baseline_total_views=0,
        post_event_total_views=0, peak_hourly_views=0, peak_hours_from_event=0, peak_to_baseline_ratio=None,
        spike_threshold=0.0, hours_above_threshold=1, spike_area_above_baseline=0.0, spike_detected=True,
        baseline_hours_observed=2, response_hours_observed=1, data_completeness_flag=False,
    ),
    "E": dict(
        baseline_avg_views_per_hour=20.0, baseline_stddev_views_per_hour=14.142135623730951, baseline_total_views=40,
        post_event_total_views=25, peak_hourly_views=25, peak_hours_from_event=72, peak_to_baseline_ratio=1.25,
        spike_threshold=62.42640687119285, hours_above_threshold=0, spike_area_above_baseline=5.0,
        spike_detected=False, baseline_hours_observed=2, response_hours_observed=1, data_completeness_flag=False,
    ),
}

TRUE_PEAK = {"A": 1, "B": 0, "C": 0, "E": 72}


def quake_rows(events=None):
    chosen = events or list(EVENT_TIMES)
    return [
        (e, EVENT_TIMES[e], EVENT_TIMES[e], EVENT_TIMES[e] + dt.timedelta(minutes=5), 1.0, 2.0, 10.0, 6.5, "ml",
         f"Zone {e}", "reviewed", f'{{"id": "{e}"}}')
        for e in chosen
    ]


def pull_rows(events=None):
    chosen = set(events or EVENT_TIMES)
    return [
        ("en.wikipedia", art, hour, views, agent, "all-access", hour + dt.timedelta(hours=2), "{}", True, "{}")
        for e, hour, views, agent, art in SERIES
        if e in chosen
    ]


def frames(spark, events=None):
    return (
        spark.createDataFrame(quake_rows(events), QUAKE_SCHEMA),
        spark.createDataFrame(pull_rows(events), PULL_SCHEMA),
    )
