"""Model runs: full build, high-water run and affected refresh on the landed tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from tremorlens.jobs import attention, common
from tremorlens.operators.events import event_windows, events_latest
from tremorlens.plans import models
from tremorlens.sources.store import TableStore, keyed_upsert


@pytest.mark.parametrize("cutoff", [dt.datetime(2024, 2, 15), dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 11)])
def test_affected_refresh_equals_full_build(spark, sf01, store, cutoff):
    raw, pulls = common.raw_events(spark, sf01), common.pulls(spark, sf01)
    models.full_build(store, models.loaded_before(raw, cutoff), models.loaded_before(pulls, cutoff))
    refreshed = models.affected_refresh(store, raw, pulls, cutoff)
    full = attention.spike_mart(spark, sf01)
    assert normalise(refreshed.mart.collect()) == normalise(full.collect())
    assert normalise(refreshed.latest.collect()) == normalise(events_latest(raw).collect())
    assert normalise(refreshed.windows.collect()) == normalise(event_windows(events_latest(raw)).collect())
    assert refreshed.aligned.count() == attention.event_pageview_alignment(spark, sf01).count()


def test_affected_refresh_on_odd_rows(spark, odd, store):
    cutoff = dt.datetime(2024, 4, 1)
    raw, pulls = common.raw_events(spark, odd), common.pulls(spark, odd)
    models.full_build(store, models.loaded_before(raw, cutoff), models.loaded_before(pulls, cutoff))
    refreshed = models.affected_refresh(store, raw, pulls, cutoff)
    assert normalise(refreshed.mart.collect()) == normalise(attention.spike_mart(spark, odd).collect())


def test_keyed_upsert_is_idempotent(spark, sf01):
    raw = common.raw_events(spark, sf01)
    target = events_latest(models.loaded_before(raw, common.DEFAULT_CUTOFF))
    delta = events_latest(raw.filter(raw.ingest_time >= common.DEFAULT_CUTOFF))
    once = keyed_upsert(target, delta, ["event_id"])
    twice = keyed_upsert(once, delta, ["event_id"])
    assert normalise(once.collect()) == normalise(twice.collect())


def test_stored_aligned_table_is_partitioned_by_day(spark, sf001):
    import os

    stored = attention.event_pageview_alignment(spark, sf001)
    files = stored.inputFiles()
    assert files and all("/hour_date=" in f for f in files)
    days = {os.path.basename(os.path.dirname(f)) for f in files}
    assert len(days) > 1


def test_lifecycle_steps(spark, sf001):
    from tremorlens.jobs import dumps

    steps = [(r.action, r.table_exists, r.row_count) for r in dumps.table_lifecycle(spark, sf001).orderBy("step").collect()]
    n = steps[1][2]
    assert n > 0
    assert steps == [
        ("create_if_absent", True, 0),
        ("append", True, n),
        ("create_if_absent", True, n),
        ("reset", True, 0),
        ("append", True, n),
        ("drop", False, None),
        ("create_if_absent", True, 0),
    ]


def test_deduped_mart_ignores_reloaded_pulls(spark, sf01, tmp_path):
    from pyspark.sql import functions as F

    from tremorlens.sources.landed import read_table

    root = tmp_path / "reloaded"
    read_table(spark, sf01, "quake_events_raw").write.parquet(str(root / "quake_events_raw.parquet"))
    pulls = read_table(spark, sf01, "pageview_pulls")
    again = pulls.filter(F.col("ingest_time") < F.lit("2024-03-01"))
    pulls.unionByName(again).unionByName(again).write.parquet(str(root / "pageview_pulls.parquet"))
    # Desktop and mobile pulls are part of 'all-access', so neither more nor fewer of them count.
    finer = root.parent / "finer"
    read_table(spark, sf01, "quake_events_raw").write.parquet(str(finer / "quake_events_raw.parquet"))
    total = pulls.filter("access = 'all-access'")
    total.unionByName(total.withColumn("access", F.lit("desktop"))).write.parquet(str(finer / "pageview_pulls.parquet"))
    plain = attention.deduped_attention_spike(spark, sf01).collect()
    assert normalise(plain) == normalise(attention.deduped_attention_spike(spark, str(finer)).collect())
    reloaded = attention.deduped_attention_spike(spark, str(root)).collect()
    assert normalise(plain) == normalise(reloaded)
    assert normalise(attention.spike_mart(spark, str(root)).collect()) != normalise(attention.spike_mart(spark, sf01).collect())


@pytest.mark.parametrize("stopped_at", ["events_latest", "event_windows"])
def test_affected_refresh_runs_again_after_a_stop(spark, sf001, store, monkeypatch, stopped_at):
    """A run that stops while it writes one of the tables and starts again equals a full build."""
    raw, pulls = common.raw_events(spark, sf001), common.pulls(spark, sf001)
    # A quake that moves by five days leaves stale rows behind unless its old window is known.
    moved = raw.where(F.col("status") != "deleted").orderBy("event_id").limit(1)
    later = [F.col(c) + F.expr("interval 5 days") if c == "event_time" else F.lit(dt.datetime(2024, 12, 1)).cast("timestamp").alias(c) if c in ("updated_time", "ingest_time") else F.col(c) for c in raw.columns]
    revised = raw.unionByName(moved.select(*[c.alias(n) for c, n in zip(later, raw.columns)]))
    models.full_build(store, raw, pulls)
    write = TableStore.write_snapshot

    def stop(self, df, layer, name, *args, **kwargs):
        if name == stopped_at:
            raise RuntimeError("stopped")
        return write(self, df, layer, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write_snapshot", stop)
    with pytest.raises(RuntimeError):
        models.affected_refresh(store, revised, pulls, dt.datetime(2024, 11, 1))
    monkeypatch.setattr(TableStore, "write_snapshot", write)
    again = models.affected_refresh(store, revised, pulls, dt.datetime(2024, 11, 1))
    whole = models.full_build(TableStore(spark, f"{store.root}-whole"), revised, pulls)
    for name in ("latest", "windows", "mart"):
        assert normalise(getattr(again, name).collect()) == normalise(getattr(whole, name).collect())
    assert again.aligned.count() == whole.aligned.count()
