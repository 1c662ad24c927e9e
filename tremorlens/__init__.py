"""tremorlens: measure how public attention responds to earthquakes, on Spark.

The library loads hourly pageview dumps, pageview API responses and GeoJSON
quake feeds into layered tables, keeps the latest revision of every quake,
aligns hourly traffic to a window around it and reports baseline, peak,
spike and completeness metrics per quake.  Every operator is a plain
DataFrame -> DataFrame function; the ``jobs`` package binds them to tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
