"""Title surges, local attention, refill plans and control tests against brute force on small rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from statistics import fmean, median, stdev

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from tremorlens.jobs import attention, feeds
from tremorlens.operators import attention as att
from tremorlens.operators.attribution import attributed_hours
from tremorlens.operators.events import event_windows
from tremorlens.operators.places import local_articles, nearby_hours, scoped_hours, tied_hours
from tremorlens.operators.series import reconciled_hours
from tremorlens.operators.surges import title_surges

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 4, 10, 8)


def micros(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def close(a, b) -> bool:
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


@pytest.mark.parametrize("before", [1, 4])
def test_title_surges_equal_zero_filled_series(spark, before):
    draw = random.Random(before)
    hours = [START + i * HOUR for i in (0, 1, 2, 3, 5, 6, 7, 8, 9)]
    event = hours[before]
    rows = []
    for title in range(60):
        for hour in draw.sample(hours, draw.randint(1, len(hours))):
            # Counts below zero occur in damaged dump lines.
            low, high = [(-9, -1), (-5, 5), (0, 0), (0, 40)][title % 4]
            rows += [("de", f"t{title}", hour, draw.randint(low, high))] * draw.choice([1, 1, 2])
    sums: dict = {}
    for _, title, hour, views in rows:
        sums.setdefault(title, {}).setdefault(hour, 0)
        sums[title][hour] += views
    wanted = {}
    for title, seen in sums.items():
        base = [seen.get(h, 0) for h in hours if h < event]
        after = [(seen.get(h, 0), h) for h in hours if h >= event]
        mean = fmean(base)
        sd = stdev(base) if len(base) > 1 else None
        peak = max(v for v, _ in after)
        area = sum(v - mean for v, _ in after if v > mean)
        wanted[title] = (mean, sd, None if sd is None else mean + 3 * sd, peak, min(h for v, h in after if v == peak), area)
    df = spark.createDataFrame(rows, "project string, article string, hour_ts timestamp, views bigint")
    found = title_surges(df, [micros(h) for h in hours], micros(event)).collect()
    assert len(found) == len(wanted)
    for r in found:
        assert all(map(close, tuple(r)[2:], wanted[r["article"]])), (r, wanted[r["article"]])
    areas = [r["spike_area_above_baseline"] for r in found]
    assert areas == sorted(areas, reverse=True)
    assert title_surges(df, [micros(h) for h in hours], micros(START)).count() == 0


def arc_km(a, b) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = ([math.radians(x) for x in p] for p in (a, b))
    x = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(x)))


@pytest.mark.parametrize("radius", [100, 2_500, 15_000])
def test_local_articles_near_poles_and_the_180th_meridian(spark, radius):
    draw = random.Random(radius)
    spots = [(89.9, 10), (-89.95, -170), (0.0, 179.9), (0.2, -179.9), (45, 0), (-17, 179.5), (-17.2, -179.9)]
    shifted = lambda p: (max(-90.0, min(90.0, p[0] + draw.uniform(-1.5, 1.5))), (p[1] + draw.uniform(-2, 2) + 180) % 360 - 180)
    events = [(f"e{i}", *shifted(spots[i % 7])) for i in range(30)] + [("none", None, 5.0)]
    places = [("en", f"a{i % 40}", *shifted(spots[i % 7])) for i in range(60)] + [("en", "a0", 5.0, None), ("en", "far", 60.0, 100.0)]
    found = local_articles(spark.createDataFrame(events, "event_id string, latitude double, longitude double"), spark.createDataFrame(places, "project string, article string, latitude double, longitude double"), radius)
    wanted = {(e, p, a) for e, *at in events for p, a, *to in places if None not in at and None not in to and arc_km(at, to) <= radius}
    assert wanted and sorted(map(tuple, found.collect())) == sorted(wanted)


def test_local_and_global_views_add_up(spark, sf01):
    windows = attention.common.windows(spark, sf01)
    rows = attention.deduped_rows(spark, sf01, windows)
    titles = rows.select("project", "article").distinct()
    local = windows.select("event_id").join(titles.filter(F.length("article") % 2 == 0))
    hours = scoped_hours(windows, rows, local)
    whole = att.hourly_attention_from_series(windows, att.hourly_series(rows))
    both = hours.groupBy("event_id", "hour_ts", "hours_from_event").agg(F.sum("total_views").alias("total_views"))
    assert normalise(both.collect()) == normalise(whole.collect())
    # The local side alone equals a plain sum over the articles tied to each event.
    plain = att.windows_join(windows, rows).join(local, ["event_id", "project", "article"]).groupBy("event_id", "hour_ts", "hours_from_event").agg(F.sum("views").alias("total_views"))
    assert normalise(hours.filter("scope = 'local'").drop("scope").collect()) == normalise(plain.collect())


@pytest.mark.parametrize("radius", [100, 2_500])
def test_views_near_quakes_are_summed_before_they_are_shuffled(spark, radius):
    draw = random.Random(radius)
    spot = lambda: (draw.uniform(-1, 1), (draw.uniform(179, 181) + 180) % 360 - 180)
    events = spark.createDataFrame([(f"e{i}", *spot(), START + draw.randrange(300) * HOUR / 2) for i in range(40)] + [("none", None, 0.0, START)], "event_id string, latitude double, longitude double, event_time timestamp")
    places = spark.createDataFrame([("en", f"a{i % 30}", *spot()) for i in range(45)] + [("en", "a0", 0.0, None)], "project string, article string, latitude double, longitude double")
    views = [("en", f"a{i}", START + h * HOUR, draw.choice([None, 1, 5, 9])) for i in range(32) for h in range(-80, 240, 3)]
    rows = spark.createDataFrame(views, "project string, article string, hour_ts timestamp, views bigint")
    windows = event_windows(events.selectExpr("*", "1D as magnitude", "1D as depth_km"))
    found = nearby_hours(events, windows, rows, places, radius)
    local = local_articles(events, places, radius)
    assert normalise(found.collect()) == normalise(tied_hours(windows, rows, local).collect())
    # One task has all articles around a quake, so it sends one row for each quake and hour, not one for each article.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin\S* \[_cube#\d+, _part#", plan)


def test_refill_plan_requests_every_hole_once(spark, tmp_path):
    watched = [(1, "en", "A/b"), (2, "en", "A/b"), (3, "en", "never"), (4, "en", "full"), (5, "de", "A/b")]
    pulls = [("en", "A/b", h, "user", "all-access") for h in (2, 3, 3, 7)] + [("en", "full", h, "user", "all-access") for h in range(10)]
    pulls += [("de", "A/b", 0, "user", "all-access"), ("de", "A/b", 5, "spider", "all-access"), ("de", "A/b", 6, "user", "desktop"), ("de", "A/b", 7, None, "all-access")]
    rows = [(p, a, START + h * HOUR + dt.timedelta(minutes=h), g, c) for p, a, h, g, c in pulls]
    spark.createDataFrame(watched, "watch_id bigint, project string, article string").write.parquet(str(tmp_path / "watchlist.parquet"))
    spark.createDataFrame(rows, "project string, article string, hour_ts timestamp, agent string, access string").write.parquet(str(tmp_path / "pageview_pulls.parquet"))
    found = feeds.gap_refill_plan(spark, str(tmp_path)).collect()
    covered = {(p, a, h) for p, a, h, g, c in pulls if (g, c) == ("user", "all-access")}
    missing = sorted((p, a, h) for p, a in {w[1:] for w in watched} for h in range(10) if (p, a, h) not in covered)
    asked = []
    for r in found:
        first, last = (int((dt.datetime.strptime(r[c], "%Y%m%d%H") - START) / HOUR) for c in ("start_stamp", "end_stamp"))
        assert r["missing_hours"] == last - first + 1
        assert r["url"].endswith(f"/{r['project']}/all-access/user/{r['article'].replace('/', '%2F')}/hourly/{r['start_stamp']}/{r['end_stamp']}")
        asked += [(r["project"], r["article"], h) for h in range(first, last + 1)]
    assert sorted(asked) == missing
    assert len(found) == 3 + 1 + 1


def test_unmoved_placebo_times_are_the_mart(spark, sf01):
    rates = {r["band"]: r for r in attention.placebo_spike_rates(spark, sf01).filter("shift_weeks = 0").collect()}
    mart = attention.deduped_attention_spike(spark, sf01).collect()
    assert sum(r["events"] for r in rates.values()) == len(mart)
    for band, r in rates.items():
        rows = [m for m in mart if (None if m["magnitude"] is None else math.floor(m["magnitude"])) == band]
        assert r["spikes"] == sum(m["spike_detected"] is True for m in rows)
        assert r["unknown"] == sum(m["spike_detected"] is None for m in rows)


def test_response_curve_matches_plain_ratios(spark, sf01):
    windows = attention.common.windows(spark, sf01)
    hourly = att.hourly_attention_from_series(windows, att.hourly_series(attention.deduped_rows(spark, sf01, windows))).collect()
    mart = {m["event_id"]: m for m in attention.deduped_attention_spike(spark, sf01).collect() if m["data_completeness_flag"] and m["baseline_avg_views_per_hour"] > 0}
    groups: dict = {}
    for h in hourly:
        if h["event_id"] in mart and h["total_views"] is not None:
            m = mart[h["event_id"]]
            band = None if m["magnitude"] is None else math.floor(m["magnitude"])
            groups.setdefault((band, h["hours_from_event"]), []).append((h["event_id"], h["total_views"] / m["baseline_avg_views_per_hour"]))
    found = attention.quake_response_curve(spark, sf01).collect()
    assert len(found) == len(groups) > 0
    for r in found:
        rows = groups[r["band"], r["hours_from_event"]]
        ratios = [x for _, x in rows]
        assert (r["observations"], r["quakes"]) == (len(rows), len({e for e, _ in rows}))
        assert close(r["mean_ratio"], fmean(ratios)) and close(r["median_ratio"], median(ratios))


def test_attribution_recovers_made_up_quakes(spark):
    curve = [0.85**k for k in range(73)]
    quakes = {"main": (0, 50_000.0, 6.8), "after": (10, 400.0, 3.0), "other": (40, 8_000.0, 5.0), "late": (200, 900.0, None)}
    usual = 30.0
    draws = lambda name, hour: quakes[name][1] * curve[hour - quakes[name][0]] if 0 <= hour - quakes[name][0] < 73 else 0.0
    views = {h: round(usual + sum(draws(q, h) for q in quakes)) for h in range(-20, 290)}
    rows = [(q, START + h * HOUR, h - at, views[h]) for q, (at, _, _) in quakes.items() for h in range(max(at - 20, -20), at + 73)]
    hourly = spark.createDataFrame(rows, "event_id string, hour_ts timestamp, hours_from_event bigint, total_views bigint")
    found = attributed_hours(hourly, spark.createDataFrame([(q, m) for q, (_, _, m) in quakes.items()], "event_id string, magnitude double")).collect()
    hours: dict = {}
    sums = dict.fromkeys(quakes, 0.0)
    for r in found:
        hours.setdefault(r["hour_ts"], [r["total_views"] - r["usual_views"]])[0] -= r["attributed_views"]
        sums[r["event_id"]] += r["attributed_views"]
    assert all(abs(left[0]) < 1e-6 * max(views.values()) for left in hours.values())
    whole = {q: sum(draws(q, h) for h in views) for q in quakes}
    assert sums["main"] == pytest.approx(whole["main"], rel=0.05)
    assert sums["other"] == pytest.approx(whole["other"], rel=0.2)
    # The small aftershock is not credited with the main shock's views.
    assert sums["after"] < 0.05 * whole["main"]
    assert attributed_hours(hourly.limit(0), spark.createDataFrame([], "event_id string, magnitude double")).count() == 0


def test_dumps_and_pulls_side_by_side(spark):
    at = lambda h: START + h * HOUR
    pulled = [("de.wikipedia", "A", at(0), 5), ("de.wikipedia", "A", at(1), None), ("de.wikipedia", "B", at(0), 7), ("de.wikipedia", "B", at(9), 7)]
    dumped = [("de", "A", 1, at(0)), ("de.m", "A", 2, at(0)), ("de.wikipedia", "A", 4, at(0)), ("de", "A", 3, at(1)), ("de", "a", 9, at(0)), ("de.m.m", "A", 9, at(0)), ("de.wikiquote", "A", 9, at(0)), ("fr", "A", 9, at(0)), ("de", "B", 6, at(1))]
    pulls = spark.createDataFrame(pulled, "project string, article string, hour_ts timestamp, views bigint")
    rows = spark.createDataFrame(dumped, "project string, article string, views bigint, hour_ts timestamp")
    found = reconciled_hours(pulls, rows, rows.select("hour_ts").distinct()).drop("project").collect()
    assert {tuple(r) for r in found} == {("A", at(0), 5, 7, 2), ("A", at(1), None, 3, None), ("B", at(0), 7, None, None), ("B", at(1), None, 6, None)}
