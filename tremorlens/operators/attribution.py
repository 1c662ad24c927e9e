"""Dividing hourly attention among the quakes that may have caused it.

An hour's views are usual traffic plus what each recent quake still draws.  A quake
draws its strength times a response curve that all quakes share.  Strengths, curve and
usual traffic are not known beforehand.  They are fitted in rounds: each hour is divided
in proportion to what the current fit expects from every quake, and the shares give
the next fit.  Shares of an hour always add up to its views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.session import cut_lineage

ROUNDS = 20


def attributed_hours(hourly: DataFrame, events: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``event_id, hour_ts, hours_from_event, total_views, attributed_views, usual_views``.

    One row for every quake and hour of its response phase.  ``hourly`` has each quake's
    hours with the views of all articles, ``events`` its magnitude.  What an
    hour's quakes are not credited with is usual traffic, the same in all rows of the
    hour.  Quakes that no hour tells apart share by magnitude, a whole step
    counting ten times as much (NULL as 0).  Hours without views or with unknown ones give none.
    """
    views = F.greatest(F.coalesce("total_views", F.lit(0)), F.lit(0)).cast("double")
    weight = F.pow(F.lit(10.0), F.coalesce("magnitude", F.lit(0.0)))
    pairs = hourly.filter(F.col("hours_from_event") >= 0).join(events.select("event_id", "magnitude"), "event_id")
    pairs = pairs.select("event_id", "hour_ts", "hours_from_event", "total_views", views.alias("v"), weight.alias("expected"))
    by_hour, by_event = Window.partitionBy("hour_ts"), Window.partitionBy("event_id")
    # At first half of each hour is usual traffic and the rest goes by magnitude.
    state = pairs.withColumn("share", F.col("v") / 2 * F.col("expected") / F.sum("expected").over(by_hour)).drop("expected")
    state = cut_lineage(state.withColumn("usual", F.col("v") / 2))
    for _ in range(rounds):
        # The curve has one value for each hour of the response phase.  All quakes count alike in it, so that
        # what follows one strong quake by chance does not become part of it.
        own = state.withColumn("part", F.col("share") / F.nullif(F.sum("share").over(by_event), F.lit(0.0)))
        drawn = {r[0]: r[1] or 0.0 for r in own.groupBy("hours_from_event").agg(F.avg("part")).collect()}
        usual = state.select("hour_ts", "usual").distinct().agg(F.avg("usual")).first()[0]
        if not drawn:
            break
        total = sum(drawn.values()) or 1.0
        curve = F.create_map(*(F.lit(x) for k, g in drawn.items() for x in (k, g / total)))[F.col("hours_from_event")]
        fitted = state.withColumn("curve", curve)
        strength = F.sum("share").over(by_event) / F.nullif(F.sum("curve").over(by_event), F.lit(0.0))
        fitted = fitted.withColumn("expected", F.coalesce(strength * F.col("curve"), F.lit(0.0)))
        every = F.nullif(F.sum("expected").over(by_hour) + F.lit(usual), F.lit(0.0))
        fitted = fitted.withColumn("scale", F.coalesce(F.col("v") / every, F.lit(0.0)))
        state = cut_lineage(
            fitted.select("event_id", "hour_ts", "hours_from_event", "total_views", "v", (F.col("expected") * F.col("scale")).alias("share"), (F.lit(usual) * F.col("scale")).alias("usual"))
        )
    return state.select("event_id", "hour_ts", "hours_from_event", "total_views", F.col("share").alias("attributed_views"), F.col("usual").alias("usual_views"))
