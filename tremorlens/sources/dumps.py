"""Hourly pageview dump files: manifests, line decoding, parsing and filters.

A landed dump line is raw bytes 'project article views bytes'.  Lines are
decoded (invalid UTF-8 becomes U+FFFD), stripped of edge whitespace and
split on single spaces; a line survives with at least three tokens and a
64-bit integer third token.  Date and hour come from the file name.
Everything here is a native column expression over the whole line table;
each input partition is parsed independently, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlens.functions.text import decode_utf8, dump_tokens, strict_long
from tremorlens.functions.times import dump_name_parts

RAW_PAGEVIEW_COLUMNS = ["project", "article", "views", "date", "hour", "ingested_at"]


def decode_lines(dump_lines: DataFrame) -> DataFrame:
    """(file_name, line) with the bytes decoded as UTF-8, nothing else changed."""
    return dump_lines.select("file_name", decode_utf8(F.col("line")).alias("line"))


def _tokenized(lines: DataFrame) -> DataFrame:
    """Add ``_t`` (tokens) and ``_views`` (the strict third token, or NULL).

    The tokens come out of a one-element ``explode``: a generated column is a
    materialised value, so the later filter on ``_views`` reads it instead of
    Catalyst inlining the decode-strip-split chain into the filter once per
    use.
    """
    tokens = F.explode(F.array(dump_tokens(F.col("line")))).alias("_t")
    return lines.select(*lines.columns, tokens).withColumn(
        "_views", F.when(F.size("_t") >= 3, strict_long(F.get(F.col("_t"), 2)))
    )


def well_formed_lines(lines: DataFrame) -> DataFrame:
    """Decoded lines with at least three tokens and an integer third token, text unchanged."""
    return _tokenized(lines).filter(F.col("_views").isNotNull()).select("file_name", "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parsed rows of decoded lines: project, article, views, file date and hour."""
    day, hour, _ = dump_name_parts(F.col("file_name"))
    return (
        _tokenized(lines)
        .filter(F.col("_views").isNotNull())
        .select(
            "file_name",
            F.get(F.col("_t"), 0).alias("project"),
            F.get(F.col("_t"), 1).alias("article"),
            F.col("_views").alias("views"),
            day.alias("date"),
            hour.alias("hour"),
        )
    )


def prefix_filter(rows: DataFrame, prefix: str = "en", keep: bool = False) -> DataFrame:
    """Drop rows whose project starts with ``prefix`` or, with ``keep``, keep only them."""
    starts = F.col("project").startswith(F.lit(prefix))
    return rows.filter(starts if keep else ~starts)


def file_calendar(names: DataFrame, column: str = "file_name") -> DataFrame:
    """(file_name, date, hour, name_valid) for a column of dump file names."""
    day, hour, valid = dump_name_parts(F.col(column))
    return names.select(F.col(column).alias("file_name"), day.alias("date"), hour.alias("hour"), valid.alias("name_valid"))


def manifest_files(manifests: DataFrame) -> DataFrame:
    """One row per listed file: position, name, download URL, date, hour, validity.

    The URL is base_url followed directly by the name, with no separator.
    """
    listed = manifests.select("manifest_id", "base_url", F.posexplode("files").alias("position", "filename"))
    day, hour, valid = dump_name_parts(F.col("filename"))
    return listed.select(
        "manifest_id",
        F.col("position").cast("int").alias("position"),
        "filename",
        F.concat(F.col("base_url"), F.col("filename")).alias("url"),
        day.alias("date"),
        hour.alias("hour"),
        valid.alias("name_valid"),
    )


def manifest_event_time() -> Column:
    """The event time of a manifest; NULL if it has none or it cannot be read."""
    return F.try_to_timestamp(F.col("event.event_time_utc"), F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))


def window_file_names(manifests: DataFrame) -> DataFrame:
    """Hourly dump names from pre_hours before to post_hours after each manifest's event hour."""
    t = F.date_trunc("hour", manifest_event_time())
    lo = F.timestamp_add("HOUR", -F.col("window.pre_hours"), t)
    hi = F.timestamp_add("HOUR", F.col("window.post_hours"), t)
    usable = manifests.filter(t.isNotNull() & lo.isNotNull() & hi.isNotNull() & (lo <= hi))
    hours = usable.select("manifest_id", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("h"))
    return hours.select(
        "manifest_id",
        F.concat(F.lit("pageviews-"), F.date_format("h", "yyyyMMdd"), F.lit("-"), F.date_format("h", "HH"), F.lit("0000.gz")).alias(
            "filename"
        ),
    )


def listed_names(manifests: DataFrame, manifest_id: int) -> DataFrame:
    """Distinct file names one manifest lists, with their validity."""
    files = manifest_files(manifests.filter(F.col("manifest_id") == F.lit(manifest_id)))
    return files.select("filename", "name_valid", "date", "hour").distinct()


def watched(rows: DataFrame, watchlist: DataFrame, project: str | None = None) -> DataFrame:
    """Rows whose exact (project, article) the watchlist lists; a repeated entry counts once.

    A left-semi join never multiplies rows.
    """
    titles = watchlist.select("project", "article")
    if project is not None:
        titles = titles.filter(F.col("project") == F.lit(project))
        rows = rows.filter(F.col("project") == F.lit(project))
    return rows.join(titles, on=["project", "article"], how="left_semi").select(*rows.columns)


def title_hourly_views(rows: DataFrame) -> DataFrame:
    """Views per (article, UTC hour) from parsed rows, ordered by hour then title."""
    ts = F.make_timestamp(
        F.year("date"), F.month("date"), F.dayofmonth("date"), F.col("hour").cast("int"), F.lit(0), F.lit(0).cast("decimal(8,6)")
    )
    return (
        rows.withColumn("ts_utc", ts)
        .groupBy("article", "ts_utc")
        .agg(F.sum("views").alias("hourly_views"))
        .orderBy("ts_utc", "article")
    )


def top_titles_per_hour(rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed (project, article) of each (date, hour), ranked 1..n.

    Ties go to project, then article, in ascending code-point order.  The
    ``row_number() <= n`` filter lets Spark keep only the top ``n`` per hour
    in each partition before the shuffle (window group limit).
    """
    from pyspark.sql import Window

    sums = rows.groupBy("date", "hour", "project", "article").agg(F.sum("views").alias("views"))
    order = Window.partitionBy("date", "hour").orderBy(F.col("views").desc(), "project", "article")
    ranked = sums.withColumn("view_rank", F.row_number().over(order)).filter(F.col("view_rank") <= n)
    return ranked.select("date", "hour", F.col("view_rank").cast("int"), "project", "article", "views")


def read_dump_files(spark, paths: list[str], line_end: str | None = "\n") -> DataFrame:
    """Landed hourly dump files (gzip text) as (file_name, line) rows.

    Hadoop's codecs decompress ``.gz`` transparently; each file is one
    unsplittable task, so parallelism follows the file count.  Lines are
    split on LF only (a CR stays in the line and is stripped later) or, with
    ``line_end=None``, on LF, CR and the pair.  The
    raw bytes are kept: the text source does not validate UTF-8, so the line
    is turned back into binary and decoded by ``decode_lines`` like any
    landed line.  The file name comes from the file's metadata column.
    """
    reader = spark.read if line_end is None else spark.read.option("lineSep", line_end)
    raw = reader.text(paths)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").cast("binary").alias("line"),
    )
