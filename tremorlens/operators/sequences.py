"""Earthquake sequences: quakes linked by nearness in space and time, with all their chains.

Space and time are cut into cells so small that all quakes of a cell are linked with one
another.  A cell then stands for its quakes, however many aftershocks it holds, and only
links between neighbouring cells are searched for.  A few spread quakes of each cell find most
of them.  All quakes of two cells are compared only where these leave the cells unconnected.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.operators.places import EARTH_RADIUS_KM, distance_km, earth_cube
from tremorlens.session import cut_lineage

HOUR_MICROS = 3_600_000_000
# Parts of a cell along each axis, of which each gives one quake to the first search.
PARTS = 4


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, label`` for every node: the smallest node that ``links`` (a, b) reach from it.

    Each round takes the smallest label among the neighbours and then the label of
    that label, so the rounds grow slowly with the length of a chain.
    """
    state = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    both = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    changed = not both.isEmpty()
    while changed:
        near = both.join(state.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = state.join(near, "node", "left").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        above = lower.select(F.col("node").alias("label"), F.col("label").alias("above"))
        moved = cut_lineage(lower.join(above, "label").select("node", "old", F.col("above").alias("label")))
        changed = not moved.filter("old != label").isEmpty()
        state = moved.select("node", "label")
    return state


def _linked(pairs: DataFrame, quakes: DataFrame, radius_km: float, hours: float) -> DataFrame:
    """The pairs (a, b) of cells with a quake in each that are near enough to one another."""
    side = lambda name: quakes.select(F.col("node").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("latitude", "longitude", "at")))
    near = distance_km("a_latitude", "a_longitude", "b_latitude", "b_longitude") <= float(radius_km)
    soon = F.abs(F.col("a_at") - F.col("b_at")) <= int(hours * HOUR_MICROS)
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(soon & near).select("a", "b").distinct()


def quake_sequences(events: DataFrame, radius_km: float = 100.0, hours: float = 72.0) -> DataFrame:
    """One row per sequence: sequence_id, magnitude, quakes, first_time and last_time.

    Two quakes are linked if they are at most ``radius_km`` and ``hours`` apart.  The strongest quake,
    the earliest of equals, names its sequence.  Quakes without a time or a coordinate are left out.
    """
    located = events.filter(F.col("event_time").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    # The diagonal of a cube is just shorter than the straight line between two points at the greatest distance.
    width = 0.999 * 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) / math.sqrt(3)
    span = int(hours * HOUR_MICROS)
    at = F.unix_micros("event_time")
    cell = F.array(*earth_cube(width), F.floor(at / F.lit(span)))
    part = F.array(*earth_cube(width / PARTS), F.floor(at / F.lit(span // PARTS)))
    quakes = located.select("event_id", "event_time", "magnitude", "latitude", "longitude", at.alias("at"), cell.alias("cell"), part.alias("part"))
    cells = cut_lineage(quakes.groupBy("cell").agg(F.min("event_id").alias("node")))
    quakes = cut_lineage(quakes.join(cells, "cell"))

    # Half of the steps: each pair of neighbours is met from one side only.
    steps = [s for s in product(*[range(-2, 3)] * 3, range(-1, 2)) if s > (0, 0, 0, 0)]
    step = F.explode(F.array(*(F.array(*(F.lit(x).cast("bigint") for x in s)) for s in steps))).alias("step")
    around = cells.select(F.col("node").alias("a"), "cell", step).select("a", F.zip_with("cell", "step", lambda c, s: c + s).alias("cell"))
    pairs = cut_lineage(around.join(cells.withColumnRenamed("node", "b"), "cell").select("a", "b"))

    spread = quakes.groupBy("node", "part").agg(F.min_by(F.struct("latitude", "longitude", "at"), "event_id").alias("q")).select("node", "q.*")
    links = cut_lineage(_linked(pairs, spread, radius_km, hours))
    groups = connected(cells, links)
    label = lambda name: groups.select(F.col("node").alias(name), F.col("label").alias(f"{name}_label"))
    apart = pairs.join(label("a"), "a").join(label("b"), "b").filter("a_label != b_label").select("a", "b")
    more = cut_lineage(_linked(apart, quakes, radius_km, hours))
    if not more.isEmpty():
        groups = connected(cells, links.unionByName(more))

    strongest_first = F.struct(F.coalesce(-F.col("magnitude"), F.lit(math.inf)), "event_time", "event_id")
    found = quakes.join(groups, "node").groupBy("label").agg(
        F.min_by(F.struct("event_id", "magnitude"), strongest_first).alias("main"),
        F.count(F.lit(1)).alias("quakes"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return found.select(F.col("main.event_id").alias("sequence_id"), "main.magnitude", "quakes", "first_time", "last_time")


def sequence_windows(sequences: DataFrame, hours: int = 72) -> DataFrame:
    """Analysis windows from ``hours`` before a sequence's first quake to ``hours`` after its last one."""
    return sequences.select(
        F.col("sequence_id").alias("event_id"),
        F.col("first_time").alias("event_time"),
        F.timestamp_add("HOUR", F.lit(-hours), F.col("first_time")).alias("window_start"),
        F.timestamp_add("HOUR", F.lit(hours), F.col("last_time")).alias("window_end"),
        F.col("magnitude").alias("event_magnitude"),
        F.lit(None).cast("double").alias("event_depth_km"),
    )
