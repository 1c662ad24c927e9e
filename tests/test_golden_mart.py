"""The spike mart on hand-built quakes with hand-derived expected values."""

from __future__ import annotations

import math

import pytest

from tests import golden
from tremorlens.operators import attention as att
from tremorlens.operators.align import event_pageview_alignment
from tremorlens.operators.events import event_windows, events_latest
from tremorlens.plans import models


def _hourly(spark):
    raw, pulls = golden.frames(spark)
    windows = event_windows(events_latest(raw))
    series = att.hourly_series(pulls)
    return windows, att.hourly_attention_from_series(windows, series)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_golden_mart_values(spark):
    windows, hourly = _hourly(spark)
    mart = {r.event_id: r.asDict() for r in att.spike_mart(hourly, att.windows_as_events(windows)).collect()}
    assert set(mart) == set(golden.EXPECTED)
    for event, expected in golden.EXPECTED.items():
        for column, value in expected.items():
            assert _close(mart[event][column], value), (event, column, mart[event][column], value)
    assert list(att.spike_mart(hourly, att.windows_as_events(windows)).columns) == att.MART_COLUMNS


def test_separate_operators_compose_to_the_mart(spark):
    windows, hourly = _hourly(spark)
    base, resp = att.baseline_stats(hourly), att.response_stats(hourly)
    ratio = {r.event_id: r.peak_to_baseline_ratio for r in att.peak_to_baseline_ratio(base, resp).collect()}
    detected = {r.event_id: r.spike_detected for r in att.spike_detected(base, resp).collect()}
    complete = {r.event_id: r.data_completeness_flag for r in att.data_completeness(base, resp).collect()}
    area = {r.event_id: r.spike_area_above_baseline for r in att.spike_area(hourly, base).collect()}
    above = {r.event_id: r.hours_above_threshold for r in att.hours_above_threshold(hourly, base).collect()}
    thr = {r.event_id: r.spike_threshold for r in att.spike_threshold(base).collect()}
    for event, expected in golden.EXPECTED.items():
        assert _close(ratio[event], expected["peak_to_baseline_ratio"])
        assert detected[event] == expected["spike_detected"]
        assert complete[event] == expected["data_completeness_flag"]
        assert _close(area[event], expected["spike_area_above_baseline"])
        assert above[event] == expected["hours_above_threshold"]
        assert _close(thr[event], expected["spike_threshold"])
    # D has only a response hour: it has no baseline row.
    assert "D" not in thr and "D" not in ratio


def test_offsets_truncate_toward_zero(spark):
    _, hourly = _hourly(spark)
    phases = {
        (r.event_id, r.hour_ts.hour): (r.hours_from_event, r.phase)
        for r in att.phase_split(hourly).filter("event_id = 'A'").collect()
    }
    assert phases[("A", 3)] == (0, "response")
    assert phases[("A", 4)] == (0, "response")
    assert phases[("A", 2)] == (-1, "baseline")
    assert phases[("A", 0)] == (-3, "baseline")


def test_true_peak_hour(spark):
    _, hourly = _hourly(spark)
    peaks = {r.event_id: r.true_peak_hours_from_event for r in att.true_peak_hour(hourly).collect()}
    for event, offset in golden.TRUE_PEAK.items():
        assert peaks[event] == offset


def test_mart_from_aligned_rows_equals_mart_from_hourly_series(spark):
    raw, pulls = golden.frames(spark)
    windows = event_windows(events_latest(raw))
    aligned = event_pageview_alignment(windows, pulls)
    a = att.spike_mart(att.hourly_attention_from_aligned(aligned), att.windows_as_events(windows))
    b = att.spike_mart(att.hourly_attention_from_series(windows, att.hourly_series(pulls)), att.windows_as_events(windows))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_high_water_rerun_reappends_the_newest_hour(spark, store):
    raw, pulls = golden.frames(spark, ["A"])
    first = models.full_build(store, raw, pulls)
    assert first.aligned.count() == 9
    second = models.high_water_run(store, raw, pulls)
    assert second.aligned.count() == 10
    row = second.mart.collect()[0]
    assert row.post_event_total_views == 895
    assert row.hours_above_threshold == 3
    assert math.isclose(row.spike_area_above_baseline, 495.0)


def test_affected_refresh_with_no_new_loads_changes_nothing(spark, store):
    import datetime as dt

    raw, pulls = golden.frames(spark)
    first = models.full_build(store, raw, pulls)
    before = sorted(map(tuple, first.mart.collect()))
    after = models.affected_refresh(store, raw, pulls, dt.datetime(2030, 1, 1))
    assert sorted(map(tuple, after.mart.collect())) == before
    assert after.aligned.count() == first.aligned.count()


def test_latest_revision_order(spark):
    import datetime as dt

    from tremorlens.operators.events import events_latest

    t = dt.datetime
    rows = [
        (t(2019, 7, 6, 3, 30), t(2019, 7, 6, 4), 6.9),
        (t(2019, 7, 6, 5), t(2019, 7, 6, 6), 7.0),
        (t(2019, 7, 6, 5), t(2019, 7, 6, 7), 7.1),
        (None, t(2019, 7, 6, 8), 1.0),
    ]
    raw = spark.createDataFrame(
        [("q", t(2019, 7, 6, 3, 19, 53), u, i, 0.0, 0.0, 1.0, m, "ml", "p", "reviewed", f"{{\"m\": {m}}}") for u, i, m in rows]
        + [("q", t(2019, 7, 6, 3, 19, 53), t(2019, 7, 6, 5), t(2019, 7, 6, 7), 0.0, 0.0, 1.0, 7.1, "ml", "p", "reviewed", '{"m": 7.1}')],
        golden.QUAKE_SCHEMA,
    )
    latest = events_latest(raw).collect()
    assert len(latest) == 1 and latest[0].magnitude == 7.1


def test_manifest_window_names(spark):
    from tremorlens.sources.dumps import window_file_names

    manifests = spark.createDataFrame(
        [(1, ("m", 7.1, "2019-07-06T03:19:53Z"), (6, 24)), (2, (None, None, None), None)],
        "manifest_id bigint, event struct<name:string, magnitude:double, event_time_utc:string>, "
        "window struct<pre_hours:int, post_hours:int>",
    )
    names = sorted(r.filename for r in window_file_names(manifests).collect())
    assert len(names) == 31
    assert names[0] == "pageviews-20190705-210000.gz" and names[-1] == "pageviews-20190707-030000.gz"


def test_article_spikes(spark, tmp_path):
    """Values derived by hand from the made-up series; article a2 has no baseline and no row."""
    from tremorlens.jobs.attention import article_event_spike

    for name, rows in zip(("quake_events_raw", "pageview_pulls"), golden.frames(spark)):
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {r["article"]: tuple(r) for r in article_event_spike(spark, str(tmp_path)).collect()}
    assert found == {
        "a1": ("A", "en.wikipedia", "a1", 100.0, 10.0, 300, 130.0, True, 3, 4),
        "b": ("B", "en.wikipedia", "b", 10.0, None, 50, None, None, 1, 1),
        "c": ("C", "en.wikipedia", "c", 0.0, 0.0, 0, 0.0, True, 2, 1),
        "e": ("E", "en.wikipedia", "e", 20.0, pytest.approx(14.1421356237), 25, pytest.approx(62.4264068712), False, 2, 1),
    }


def test_the_hourly_series_is_broadcast_not_the_windows(spark):
    _, hourly = _hourly(spark)
    plan = hourly._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildLeft" in plan and "BuildRight" not in plan
