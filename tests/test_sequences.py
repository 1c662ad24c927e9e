"""Quake sequences, verdict delay, article surges and pull plans against brute force on whole small tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import fmean, stdev

import pytest

from tests.compare import normalise
from tests.test_surges import arc_km, close
from tremorlens.jobs import attention, common, feeds
from tremorlens.operators.sequences import quake_sequences

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 4, 10, 8)


def chained(quakes, radius, hours):
    """Groups of (id, time, lat, lon, magnitude) by comparing all pairs."""
    root = {q[0]: q[0] for q in quakes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(quakes):
        for b in quakes[:i]:
            if abs(a[1] - b[1]) <= hours * HOUR and arc_km(a[2:4], b[2:4]) <= radius:
                root[find(a[0])] = find(b[0])
    groups = defaultdict(list)
    for q in quakes:
        groups[find(q[0])].append(q)
    return list(groups.values())


def summary(group):
    main = min(group, key=lambda q: (math.inf if q[4] is None else -q[4], q[1], q[0]))
    return main[0], main[4], len(group), min(q[1] for q in group), max(q[1] for q in group)


@pytest.mark.parametrize("seed", [1, 2])
def test_sequences_equal_all_pairs(spark, seed):
    draw = random.Random(seed)
    spots = [(0.0, 179.8), (0.3, -179.8), (89.5, 20.0), (38.0, 30.0), (38.9, 30.4), (-20.0, 5.0)]
    quakes = []
    for i in range(260):
        lat, lon = spots[i % 6]
        lat, lon = min(lat + draw.gauss(0, 0.7), 90.0), (lon + draw.gauss(0, 0.9) + 180) % 360 - 180
        quakes.append((f"q{i:03}", START + draw.uniform(0, 2500) * HOUR, lat, lon, draw.choice([None, 1.0, 2.5, 2.5, 6.0])))
    # Exact limits of time, repeated spots and times, and a chain.
    quakes += [("t0", START, 60.0, 60.0, 3.0), ("t1", START + 72 * HOUR, 60.0, 60.0, 3.0), ("t2", START + 72 * HOUR, 60.0, 60.0, None), ("u0", START + 145 * HOUR, 60.0, 60.0, 9.0)]
    quakes += [(f"c{i:02}", START + 71 * i * HOUR, -50.0, 0.9 * i, 1.0) for i in range(25)]
    odd = [("n1", None, 1.0, 1.0, 1.0), ("n2", START, None, 1.0, 1.0)]
    df = spark.createDataFrame(quakes + odd, "event_id string, event_time timestamp, latitude double, longitude double, magnitude double")
    wanted = [summary(g) for g in chained(quakes, 100, 72)]
    assert 20 < len(wanted) < len(quakes) - 50
    assert normalise(quake_sequences(df).collect()) == normalise(wanted)
    assert quake_sequences(df.limit(0)).count() == 0


def test_sequences_of_one_quake_have_its_metrics(spark, sf01):
    mart = {r["event_id"]: r for r in attention.deduped_attention_spike(spark, sf01).collect()}
    found = attention.quake_sequence_spike(spark, sf01).collect()
    latest = [(r["event_id"], r["event_time"], r["latitude"], r["longitude"], r["magnitude"]) for r in common.latest(spark, sf01).collect()]
    groups = {s[0]: s for s in map(summary, chained([q for q in latest if None not in q[1:4]], 100, 72))}
    alone = 0
    for r in found:
        assert normalise([r[:5]]) == normalise([groups[r["sequence_id"]]])
        if r["quakes"] == 1:
            alone += 1
            assert all(close(r[c], mart[r["sequence_id"]][c]) for c in r.asDict() if c in mart[r["sequence_id"]])
    assert alone and len(found) > alone


def user_rows(spark, root):
    rows = common.pulls(spark, root, ["project", "article", "hour_ts", "views", "agent", "access", "ingest_time"]).collect()
    return [r for r in rows if (r["agent"], r["access"]) == ("user", "all-access")]


def latest_views(rows):
    """Views per (project, article, hour): those of the last load, of equal times the most."""
    best = {}
    for r in rows:
        key, order = (r["project"], r["article"], r["hour_ts"]), (r["ingest_time"], r["views"] is not None, r["views"] or 0)
        if key not in best or order > best[key][0]:
            best[key] = order, r["views"]
    return {key: views for key, (_, views) in best.items()}


def verdict(event_time, rows):
    hours = defaultdict(list)
    for (_, _, hour), views in latest_views(rows).items():
        hours[hour].append(views)
    sums = {h: sum(v for v in views if v is not None) if any(v is not None for v in views) else None for h, views in hours.items()}
    before = [v for h, v in sums.items() if h <= event_time - HOUR and v is not None]
    after = [v for h, v in sums.items() if h > event_time - HOUR and v is not None]
    if len(before) < 2 or not after:
        return None
    return max(after) >= fmean(before) + 3 * stdev(before)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_verdicts_equal_marts_of_the_loads_so_far(spark, data_dir, name):
    root = f"{data_dir}/{name}"
    rows = user_rows(spark, root)
    wanted = {w: [0] * 5 for w in range(1, 15)}
    for quake in common.latest(spark, root).collect():
        at = quake["event_time"]
        if at is None:
            continue
        near = [r for r in rows if abs(r["hour_ts"] - at) <= 72 * HOUR]
        final = verdict(at, near)
        if final is None:
            continue
        for wait, counts in wanted.items():
            early = verdict(at, [r for r in near if r["ingest_time"] <= at + wait * 24 * HOUR])
            counts[0] += 1
            counts[1 if early is None else 2 if early == final else 3 if early else 4] += 1
    found = attention.spike_verdict_delay(spark, root).collect()
    assert {r["wait_days"]: list(r)[1:] for r in found} == wanted
    assert len(found) == 14


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_article_surges_equal_a_walk_through_each_series(spark, data_dir, name):
    root = f"{data_dir}/{name}"
    series = defaultdict(list)
    for (project, article, hour), views in latest_views(user_rows(spark, root)).items():
        if views is not None:
            series[project, article].append((hour, views))
    latest = [q for q in common.latest(spark, root).collect() if q["event_time"] is not None]
    places = spark.read.parquet(f"{root}/article_places.parquet").collect()

    def strongest(start, quakes):
        fits = [q for q in quakes if q["event_time"] - HOUR < start <= q["event_time"] + 72 * HOUR]
        order = lambda q: (-math.inf if q["magnitude"] is None else q["magnitude"], q["event_time"], q["event_id"])
        return max(fits, key=order)["event_id"] if fits else None

    wanted = []
    for title, hours in series.items():
        spots = [(p["latitude"], p["longitude"]) for p in places if (p["project"], p["article"]) == title and None not in (p["latitude"], p["longitude"])]
        local = [q for q in latest if None not in (q["latitude"], q["longitude"]) and any(arc_km(s, (q["latitude"], q["longitude"])) <= 100 for s in spots)]
        opened = None
        for hour, views in sorted(hours):
            base = [v for h, v in hours if hour - 72 * HOUR <= h < hour]
            if len(base) < 48 or (opened and hour <= opened + 72 * HOUR):
                continue
            mean, limit = fmean(base), fmean(base) + 3 * stdev(base)
            if views > mean and views >= limit:
                opened = hour
                after = [v for h, v in hours if hour <= h <= hour + 72 * HOUR]
                wanted.append((*title, hour, max(after), sum(v >= limit for v in after), sum(v - mean for v in after if v > mean), strongest(hour, latest), strongest(hour, local)))
    found = attention.article_surge_attribution(spark, root).collect()
    assert normalise(found, 4) == normalise(wanted, 4)
    assert wanted or name == "odd"


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_pull_plan_asks_for_each_needed_hour_once(spark, data_dir, name):
    root = f"{data_dir}/{name}"
    covered = {(r["project"], r["article"], r["hour_ts"]) for r in user_rows(spark, root)}
    last = dt.datetime(2024, 6, 30, 22)
    needed = defaultdict(set)
    rows = spark.read.parquet(f"{root}/article_places.parquet").select("project", "article", "latitude", "longitude").distinct().collect()
    places = [tuple(r) for r in rows if None not in tuple(r)[2:]]
    for q in common.latest(spark, root).collect():
        for p in places:
            if None in (q["event_time"], q["latitude"], q["longitude"]) or arc_km(p[2:], (q["latitude"], q["longitude"])) > 100:
                continue
            hour = (q["event_time"] - 72 * HOUR).replace(minute=0, second=0, microsecond=0)
            while hour <= min(last, q["event_time"] + 72 * HOUR):
                if hour >= q["event_time"] - 72 * HOUR and (*p[:2], hour) not in covered:
                    needed[*p[:2], hour].add(q["event_id"])
                hour += HOUR
    asked = []
    for r in feeds.quake_article_pull_plan(spark, root).collect():
        first, end = (dt.datetime.strptime(r[c], "%Y%m%d%H") for c in ("start_stamp", "end_stamp"))
        hours = [(r["project"], r["article"], first + i * HOUR) for i in range(r["hours"])]
        assert hours[-1][2] == end and r["quakes"] == len(set().union(*(needed[h] for h in hours)))
        assert (r["project"], r["article"], end + HOUR) not in needed
        asked += hours
    assert sorted(asked) == sorted(needed)
    assert asked or name == "odd"
