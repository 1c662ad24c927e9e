"""Pageview series operators: dedup, conflicts, rollups, gaps, late loads.

The series key of a pageview row is (project, article, hour_ts, agent,
access).  Overlapping 25-hour API pulls report the same key many times,
sometimes with different counts; these operators measure and remove that.
Every grouping below is an aggregation with map-side partial
aggregation, so a hot article is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.functions.times import hours_between, timestamp_from_micros, utc_timestamp
from tremorlens.operators.attention import agent_filter

SERIES_KEY = ["project", "article", "hour_ts", "agent", "access"]

HOUR_MICROS = 3_600_000_000


def series_dedup(pulls: DataFrame) -> DataFrame:
    """One row per series key: views and ingest_time of the latest load.

    The winner has the greatest ingest_time, then the greatest views (NULL
    lowest).  NULL agents form a key value of their own.  Applying it twice
    changes nothing.
    """
    w = F.max(F.struct("ingest_time", "views")).alias("_w")
    return pulls.groupBy(*SERIES_KEY).agg(w).select(*SERIES_KEY, "_w.views", "_w.ingest_time")


def pull_conflicts(pulls: DataFrame) -> DataFrame:
    """Series keys whose rows hold at least two distinct non-NULL view counts."""
    return (
        pulls.groupBy(*SERIES_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("views").alias("n_distinct_views"),
            F.min("views").alias("min_views"),
            F.max("views").alias("max_views"),
        )
        .filter(F.col("n_distinct_views") >= 2)
    )


def daily_rollup(pulls: DataFrame, agent: str = "user") -> DataFrame:
    """Views, rows and distinct hours per (project, article, UTC day)."""
    rows = agent_filter(pulls, agent).withColumn("day", F.to_date("hour_ts"))
    return rows.groupBy("project", "article", "day").agg(
        F.sum("views").alias("views"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("hour_ts").alias("hours_observed"),
    )


def gap_report(pulls: DataFrame, agent: str = "user") -> DataFrame:
    """Per (project, article): span, expected, observed and missing hours, longest gap.

    Distinct hours are formed first (bounded by the time span, not by the
    number of pulls), then one window per article finds the gaps between
    consecutive observed hours.
    """
    hours = agent_filter(pulls, agent).select("project", "article", "hour_ts").distinct()
    by_article = Window.partitionBy("project", "article").orderBy("hour_ts")
    gaps = hours.withColumn("_gap", hours_between(F.lag("hour_ts").over(by_article), F.col("hour_ts")) - 1)
    out = gaps.groupBy("project", "article").agg(
        F.min("hour_ts").alias("first_hour"),
        F.max("hour_ts").alias("last_hour"),
        F.count(F.lit(1)).alias("observed_hours"),
        F.coalesce(F.max(F.greatest(F.col("_gap"), F.lit(0))), F.lit(0)).cast("bigint").alias("longest_gap_hours"),
    )
    expected = (hours_between(F.col("first_hour"), F.col("last_hour")) + 1).alias("expected_hours")
    return out.select(
        "project",
        "article",
        "first_hour",
        "last_hour",
        expected,
        "observed_hours",
        (expected - F.col("observed_hours")).alias("missing_hours"),
        "longest_gap_hours",
    )


def missing_runs(covered: DataFrame, titles: DataFrame, first: int, last: int) -> DataFrame:
    """Whole runs of hours that a title's series lacks: project, article, start, end, missing_hours.

    ``covered`` has project, article and hour_ts.  The span goes from hour ``first`` to
    hour ``last`` (epoch microseconds).  Each title also gets the hours just outside
    the span, so a hole at either end, or a series without rows, lies between two
    neighbours like any other.
    """
    titles = titles.select("project", "article").distinct()
    hours = covered.select("project", "article", F.date_trunc("hour", "hour_ts").alias("hour")).distinct()
    ends = F.array(*(F.timestamp_micros(F.lit(at)) for at in (first - HOUR_MICROS, last + HOUR_MICROS)))
    known = hours.join(titles, ["project", "article"], "left_semi").unionByName(titles.withColumn("hour", F.explode(ends)))
    by_title = Window.partitionBy("project", "article").orderBy("hour")
    holes = known.withColumn("_before", F.lag("hour").over(by_title)).withColumn("missing_hours", hours_between(F.col("_before"), F.col("hour")) - 1)
    start, end = F.timestamp_add("HOUR", F.lit(1), F.col("_before")), F.timestamp_add("HOUR", F.lit(-1), F.col("hour"))
    return holes.filter(F.col("missing_hours") > 0).select("project", "article", start.alias("start"), end.alias("end"), "missing_hours")


def needed_runs(wanted: DataFrame, covered: DataFrame, last: int) -> DataFrame:
    """Whole runs of hours that events need of a title and its series lacks: project, article, start, end, hours, quakes.

    ``wanted`` has project, article, window_start and window_end, one row per event and title.
    A window needs the full hours from its start to its end, but none after ``last`` (epoch
    microseconds).  ``covered`` has project, article and hour_ts.  ``quakes`` counts the events
    that need an hour of the run.  An hour is listed once, however many events need it.
    """
    title, hour = ["project", "article"], F.lit(HOUR_MICROS)
    first = F.ceil(F.unix_micros("window_start") / hour)
    end = F.least(F.floor(F.unix_micros("window_end") / hour), F.lit(last // HOUR_MICROS))
    spans = wanted.select(*title, first.alias("first"), end.alias("end")).filter("first <= end").groupBy(*title, "first", "end").agg(F.count(F.lit(1)).alias("n"))
    # Each span adds only the hours that no earlier one reached.
    reached = F.max("end").over(Window.partitionBy(*title).orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = spans.select(*title, F.greatest("first", reached + 1).alias("first"), "end").filter("first <= end")
    have = covered.select(*title, F.floor(F.unix_micros("hour_ts") / hour).alias("hour")).distinct()
    lacking = fresh.select(*title, F.explode(F.sequence("first", "end")).alias("hour")).join(have, [*title, "hour"], "left_anti")
    # Running sums give the events begun by an hour, and those over before it.
    marks = lacking.withColumn("lacks", F.lit(True))
    for name, at in (("begun", F.col("first")), ("over", F.col("end") + 1)):
        marks = marks.unionByName(spans.groupBy(*title, at.alias("hour")).agg(F.sum("n").alias(name)), allowMissingColumns=True)
    in_time = Window.partitionBy(*title).orderBy("hour")
    so_far = in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = marks.select(*title, "hour", "lacks", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("begun", "over"))).filter("lacks")
    runs = counted.withColumn("run", F.col("hour") - F.row_number().over(in_time)).groupBy(*title, "run").agg(
        F.min("hour").alias("first"), F.max("hour").alias("end"), F.count(F.lit(1)).alias("hours"), (F.max("begun") - F.min("over")).alias("quakes")
    )
    at = lambda c: F.timestamp_micros(F.col(c) * hour)
    return runs.select(*title, at("first").alias("start"), at("end").alias("end"), "hours", "quakes")


def loaded_before(pulls: DataFrame, cutoff) -> DataFrame:
    return pulls.filter(F.col("ingest_time") < utc_timestamp(cutoff))


def high_water_mark(pulls: DataFrame, cutoff) -> int | None:
    """Greatest hour_ts among rows loaded before ``cutoff`` (epoch micros), or None."""
    return loaded_before(pulls, cutoff).agg(F.unix_micros(F.max("hour_ts"))).first()[0]


def high_water_filter(rows: DataFrame, mark, column: str = "hour_ts") -> DataFrame:
    """Rows at or after the stored maximum ``mark``; every row when it is None.

    The mark is a literal, so the comparison is pushed into the Parquet scan
    and can skip row groups by their min/max statistics.
    """
    if mark is None:
        return rows
    return rows.filter(F.col(column) >= timestamp_from_micros(mark))


def late_loads(pulls: DataFrame, cutoff, mark) -> DataFrame:
    """Rows loaded at or after ``cutoff`` for hours before the mark, per article."""
    if mark is None:
        return pulls.filter(F.lit(False)).select(
            "project",
            "article",
            F.lit(None).cast("bigint").alias("rows_skipped"),
            F.lit(None).cast("bigint").alias("views_skipped"),
            F.col("hour_ts").alias("first_hour"),
            F.col("hour_ts").alias("last_hour"),
        )
    late = pulls.filter((F.col("ingest_time") >= utc_timestamp(cutoff)) & (F.col("hour_ts") < timestamp_from_micros(mark)))
    return late.groupBy("project", "article").agg(
        F.count(F.lit(1)).alias("rows_skipped"),
        F.sum("views").alias("views_skipped"),
        F.min("hour_ts").alias("first_hour"),
        F.max("hour_ts").alias("last_hour"),
    )


def access_consistency(pulls: DataFrame) -> DataFrame:
    """Per series hour: all-access views against desktop plus mobile-web views.

    Access values overlap ('all-access' includes the others), so the two
    should agree.  The latest load of each series key is used, so repeated
    pulls do not inflate either side.  One row per (project, article,
    hour_ts, agent) that has all three values; with one part missing, a
    difference would only show that it was not pulled.
    """
    latest = series_dedup(pulls)
    access = F.col("access")
    sums = latest.groupBy("project", "article", "hour_ts", "agent").agg(
        F.sum(F.when(access == "all-access", F.col("views"))).alias("all_access_views"),
        F.sum(F.when(access == "desktop", F.col("views"))).alias("desktop_views"),
        F.sum(F.when(access == "mobile-web", F.col("views"))).alias("mobile_web_views"),
        F.count_distinct(F.when(access.isin("all-access", "desktop", "mobile-web"), access)).alias("_values"),
    )
    parts = F.coalesce(F.col("desktop_views"), F.lit(0)) + F.coalesce(F.col("mobile_web_views"), F.lit(0))
    return sums.filter("_values = 3").select(
        "project",
        "article",
        "hour_ts",
        "agent",
        "all_access_views",
        "desktop_views",
        "mobile_web_views",
        (F.col("all_access_views") - parts).alias("difference"),
    )


def watch_coverage(pulls: DataFrame, watchlist: DataFrame, agent: str = "user") -> DataFrame:
    """Per watched title: how many hours of the whole pull span carry a row for it.

    The span runs from the least to the greatest hour_ts of all pulls.  A
    watched title with no rows at all still gets a row (0 observed hours),
    which is exactly the case a per-article gap report cannot show.
    """
    titles = watchlist.select("project", "article").distinct()
    # The span is two scalars, carried as epoch microseconds.
    lo, hi = pulls.agg(F.unix_micros(F.min("hour_ts")), F.unix_micros(F.max("hour_ts"))).first()
    seen = (
        agent_filter(pulls, agent)
        .join(titles, ["project", "article"], "left_semi")
        .groupBy("project", "article")
        .agg(F.count_distinct("hour_ts").alias("observed_hours"), F.max("hour_ts").alias("last_seen_hour"))
    )
    start = timestamp_from_micros(lo) if lo is not None else F.lit(None).cast("timestamp")
    end = timestamp_from_micros(hi) if hi is not None else F.lit(None).cast("timestamp")
    out = titles.join(seen, ["project", "article"], "left").withColumn("span_start", start).withColumn("span_end", end)
    expected = (hours_between(F.col("span_start"), F.col("span_end")) + 1).alias("span_hours")
    observed = F.coalesce(F.col("observed_hours"), F.lit(0)).cast("bigint")
    return out.select(
        "project",
        "article",
        "span_start",
        "span_end",
        expected,
        observed.alias("observed_hours"),
        (expected - observed).alias("missing_hours"),
        "last_seen_hour",
    )


def reconciled_hours(pulled: DataFrame, dumped: DataFrame, dump_hours: DataFrame) -> DataFrame:
    """Views of each pulled title and hour by both sources, and how far they differ.

    ``pulled`` has one row per title and hour.  Rows of ``dumped`` carry project codes: a
    language stands for its Wikipedia, and so does the language with '.m' (mobile pages).
    Only titles that were pulled and the hours in ``dump_hours`` are compared.
    """
    title, hour = ["project", "article"], ["project", "article", "hour_ts"]
    code = F.regexp_replace("project", r"\.m\z", "")
    project = F.when(F.col("project").endswith(".wikipedia"), F.col("project")).when(~F.contains(code, F.lit(".")), F.concat(code, F.lit(".wikipedia")))
    dumped = dumped.withColumn("project", project).groupBy(*hour).agg(F.sum("views").alias("dump_views"))
    dumped = dumped.join(pulled.select(*title).distinct(), title, "left_semi")
    pulled = pulled.join(dump_hours, "hour_ts", "left_semi").select(*hour, F.col("views").alias("api_views"))
    both = pulled.join(dumped, hour, "full")
    return both.select(*hour, "api_views", "dump_views", (F.col("dump_views") - F.col("api_views")).alias("difference"))
