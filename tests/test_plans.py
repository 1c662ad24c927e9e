"""Physical plans: bucketed range joins, pushed filters, no Python in the data path."""

from __future__ import annotations

from tremorlens.jobs import attention, common, dumps, series
from tremorlens.operators.align import event_pageview_alignment


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _all_plans(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_alignment_is_an_equi_join_on_hour_buckets(spark, sf001):
    df = event_pageview_alignment(common.windows(spark, sf001), common.pulls(spark, sf001))
    plan = _all_plans(df)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_mart_has_no_python_evaluation_and_no_nested_loops(spark, sf001):
    plan = _all_plans(attention.spike_mart(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan


def test_pageview_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    df = series.daily_attention_rollup(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "raw_payload" not in text and "request_params" not in text
    mart = attention.spike_mart(spark, sf001)
    mart_text = _all_plans(mart)
    assert "PushedFilters: [IsNotNull(agent), EqualTo(agent,user)" in mart_text


def test_top_titles_limit_runs_before_the_shuffle(spark, sf001):
    df = dumps.top_articles_per_dump_hour(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def test_shuffled_alignment_equals_broadcast_alignment(spark, sf001):
    from tests.compare import normalise

    windows, pulls = common.windows(spark, sf001), common.pulls(spark, sf001)
    broadcast = normalise(event_pageview_alignment(windows, pulls).collect())
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    try:
        for name in names:
            spark.conf.set(name, "-1")
        shuffled = event_pageview_alignment(windows, pulls)
        assert "SortMergeJoin" in _plan(shuffled)
        assert normalise(shuffled.collect()) == broadcast
    finally:
        for name in names:
            spark.conf.unset(name)


def test_files_of_a_partition_hold_separate_sorted_ranges(spark, store):
    rows = spark.range(0, 20_000, 1, 7).selectExpr("id % 2 as day", "lpad(string(id * 7919 % 20000), 5, '0') as article")
    # So few rows would otherwise be merged into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = store.write_snapshot(rows, "raw", "t", partition_by=["day"], sort_within=["article"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = table.selectExpr("day", "article", "_metadata.file_path as path").collect()
    held = {}
    for r in files:
        held.setdefault((r.day, r.path), []).append(r.article)
    assert all(articles == sorted(articles) for articles in held.values())
    ranges = sorted((day, min(a), max(a)) for (day, _), a in held.items())
    assert len(ranges) > 2
    assert all(x[0] != y[0] or x[2] < y[1] for x, y in zip(ranges, ranges[1:]))
