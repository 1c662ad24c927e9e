"""Approximate summaries: distinct counts, quantiles and heavy hitters.

All three are single aggregation passes with map-side partial states of
bounded size (HyperLogLog++ registers, Greenwald-Khanna summaries, counters
of frequent titles), so a hot group costs one small state per input
partition before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.session import cut_lineage

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error bound is five standard deviations away.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def distinct_titles_per_hour(rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (project, article) pairs per (date, hour)."""
    title = F.concat_ws("\u0000", F.col("project"), F.col("article"))
    return rows.groupBy("date", "hour").agg(F.approx_count_distinct(title, rsd).cast("bigint").alias("distinct_titles_estimate"))


def view_quantiles(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 95th percentile of views per article."""
    q = F.percentile_approx("views", [0.5, 0.95], accuracy)
    return (
        rows.filter(F.col("views").isNotNull())
        .groupBy("project", "article")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("project", "article", "n", F.col("_q")[0].alias("median_views"), F.col("_q")[1].alias("p95_views"))
    )


def _summaries(counters: int):
    """A function from batches of titles and views to a summary of at most ``counters`` titles.

    When there are twice as many, the largest one beyond the limit is subtracted from all
    and what falls to zero is dropped.  Each such step takes more than ``counters``
    times its amount out of the summary, so no title loses more than all views / counters.
    """

    def pruned(table: pa.Table, most: int) -> pa.Table:
        table = table.group_by(["project", "article"]).aggregate([("views", "sum")]).rename_columns(["project", "article", "views"])
        if len(table) <= most:
            return table
        views = table["views"].to_numpy()
        views = views - np.partition(views, -counters - 1)[-counters - 1]
        return table.set_column(2, "views", pa.array(views)).filter(pa.array(views > 0))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = None, 0
        for batch in batches:
            if batch.num_rows:
                part = pa.Table.from_batches([batch])
                total += int(np.sum(part["views"].to_numpy()))
                held = pruned(part if held is None else pa.concat_tables([held, part]), 2 * counters)
        if held is not None:
            every = pa.table([pa.array([None], pa.string()), pa.array([None], pa.string()), pa.array([total])], held.column_names)
            yield from pa.concat_tables([pruned(held, counters), every]).combine_chunks().to_batches()

    return summarise


def heavy_hitters(rows: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Titles holding at least ``min_share`` of all non-negative views, in one pass over the rows.

    Every task keeps a summary of fixed size, whatever the number of titles,
    and the summaries are added up.  An estimate is at most a quarter of ``min_share`` of all
    views too low and never too high.  Titles are reported from three quarters of
    ``min_share`` on, so none at or above ``min_share`` is missing and none below
    half of it is named.
    """
    counted = rows.filter(F.col("views") >= 0).select("project", "article", "views")
    found = counted.mapInArrow(_summaries(math.ceil(4 / min_share)), "project string, article string, views bigint")
    # Only the row with the total has no project.
    sums = cut_lineage(found.groupBy("project", "article").agg(F.sum("views").alias("views_estimate")))
    total = sums.filter(F.col("project").isNull()).select("views_estimate").first()
    least = 0.75 * min_share * (total[0] if total else 0)
    return sums.filter(F.col("project").isNotNull() & (F.col("views_estimate") >= F.lit(least)))
