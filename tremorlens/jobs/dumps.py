"""Jobs over the landed hourly dump lines and the dump manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlens.jobs import common
from tremorlens.operators.series import reconciled_hours, series_dedup
from tremorlens.operators.surges import title_surges
from tremorlens.plans import archive_loads, dump_loads
from tremorlens.session import run_dir
from tremorlens.sources import dumps
from tremorlens.sources.landed import read_table

# The manifest of the main shock's 31 dump hours.
MAIN_MANIFEST_NAME = "harlow_m68_pageviews"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dump_lines", ["file_name", "line"])


def _manifests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dump_manifests")


def _watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist", ["watch_id", "project", "article"])


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return dumps.parse_lines(dumps.decode_lines(_lines(spark, root)))


def _manifest_id(spark: SparkSession, root: str, name: str) -> int:
    row = _manifests(spark, root).filter(F.col("manifest_name") == F.lit(name)).select("manifest_id").first()
    if row is None:
        raise ValueError(f"no manifest named {name!r}")
    return int(row[0])


def dump_line_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line decoded from bytes, invalid UTF-8 replaced."""
    return dumps.decode_lines(_lines(spark, root))


def malformed_line_filter(spark: SparkSession, root: str) -> DataFrame:
    """Decoded lines that parse: three or more tokens, integer third token."""
    return dumps.well_formed_lines(dumps.decode_lines(_lines(spark, root)))


def dump_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every well-formed line parsed into project, article, views, file date and hour."""
    return _parsed(spark, root)


def project_prefix_filter(spark: SparkSession, root: str, prefix: str = "en", keep: bool = False) -> DataFrame:
    """Parsed rows without (or, with ``keep``, only) projects starting with ``prefix``."""
    return dumps.prefix_filter(_parsed(spark, root), prefix, keep)


def dump_file_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct dump name seen in lines or manifests, validated and parsed."""
    from_lines = _lines(spark, root).select("file_name")
    from_manifests = _manifests(spark, root).select(F.explode("files").alias("file_name"))
    names = from_lines.unionByName(from_manifests).filter(F.col("file_name").isNotNull()).distinct()
    return dumps.file_calendar(names)


def manifest_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every file of every manifest with URL, date, hour and validity."""
    return dumps.manifest_files(_manifests(spark, root))


def manifest_from_window(spark: SparkSession, root: str) -> DataFrame:
    """File names derived from each manifest's event time and window."""
    return dumps.window_file_names(_manifests(spark, root))


def watchlist_filter(spark: SparkSession, root: str) -> DataFrame:
    """Parsed dump rows of watched (project, article) pairs only."""
    return dumps.watched(_parsed(spark, root), _watchlist(spark, root))


def article_hourly_views(spark: SparkSession, root: str) -> DataFrame:
    """Hourly views of each watched English Wikipedia title across all dump files."""
    rows = dumps.watched(_parsed(spark, root), _watchlist(spark, root), project="en.wikipedia")
    return dumps.title_hourly_views(rows)


def top_articles_per_dump_hour(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most viewed titles of each hourly dump file, all projects."""
    return dumps.top_titles_per_hour(_parsed(spark, root), n)


def dump_manifest_ingest(
    spark: SparkSession,
    root: str,
    manifest_id: int | None = None,
    ingested_at=None,
    keep_en: bool = False,
    tables: str | None = None,
    dump_folder: str | None = None,
) -> DataFrame:
    """Append one manifest's well-formed lines to the raw pageviews table.

    The table lies in the folder ``tables`` and keeps its earlier loads; by
    default each run has a new one.  The lines come from the landed line
    table or, with ``dump_folder``, from the ``.gz`` files in that folder.
    Every listed name is validated before anything is written.  The rows are
    stored partitioned by date and clustered by project and article; the
    rows returned are those read back from the table.
    """
    manifest_id = manifest_id if manifest_id is not None else _manifest_id(spark, root, MAIN_MANIFEST_NAME)
    manifests = _manifests(spark, root)
    lines = dump_loads.listed_file_lines(manifests, manifest_id, dump_folder) if dump_folder else _lines(spark, root)
    rows = dump_loads.manifest_rows(manifests, lines, manifest_id, keep_en)
    rows = dump_loads.with_ingested_at(rows, ingested_at or dump_loads.utc_now())
    store = common.table_store(spark, "raw_pageviews", tables)
    store.append(rows, "raw", "raw_pageviews", partition_by=["date"], sort_within=["project", "article"])
    return store.read_appended("raw", "raw_pageviews").select(*dumps.RAW_PAGEVIEW_COLUMNS)


def manifest_archive_load(spark: SparkSession, root: str, dump_folder: str, keep_en: bool = False, tables: str | None = None) -> DataFrame:
    """Load the gzip files in ``dump_folder`` that the manifests name; what each file brought.

    The raw pageviews table lies in the folder ``tables``, by default a new one.
    """
    table = f"{tables or run_dir(spark, 'manifest_archive_load')}/raw/archived_pageviews"
    return archive_loads.load_archives(_manifests(spark, root), dump_folder, table, keep_en)


def dump_ingest_dry_run(spark: SparkSession, root: str, manifest_id: int | None = None, keep_en: bool = False) -> DataFrame:
    """Count the rows a manifest load would append; writes nothing."""
    manifest_id = manifest_id if manifest_id is not None else _manifest_id(spark, root, MAIN_MANIFEST_NAME)
    rows = dump_loads.manifest_rows(_manifests(spark, root), _lines(spark, root), manifest_id, keep_en)
    return dump_loads.dry_run_count(rows)


def dump_ingest_restart(
    spark: SparkSession, root: str, manifest_id: int | None = None, keep_en: bool = False, table_path: str | None = None
) -> DataFrame:
    """Restart-safe manifest load: every file committed exactly once, whole."""
    manifest_id = manifest_id if manifest_id is not None else _manifest_id(spark, root, MAIN_MANIFEST_NAME)
    path = table_path or f"{run_dir(spark, 'raw_pageviews_restartable')}"
    dump_loads.restartable_load(spark, path, _manifests(spark, root), _lines(spark, root), manifest_id, keep_en)
    return dump_loads.read_committed(spark, path)


def watchlist_dump_series(spark: SparkSession, root: str, manifest_id: int | None = None) -> DataFrame:
    """Hourly views of watched English Wikipedia titles from one manifest, English rows kept.

    The manifest's rows are appended to the raw table first; the series is
    published as a staged table and returned ordered by hour, then title.
    """
    manifest_id = manifest_id if manifest_id is not None else _manifest_id(spark, root, MAIN_MANIFEST_NAME)
    rows = dump_loads.manifest_rows(_manifests(spark, root), _lines(spark, root), manifest_id, keep_en=True)
    store = common.table_store(spark, "watchlist_dump_series")
    store.append(dump_loads.with_ingested_at(rows, dump_loads.utc_now()), "raw", "raw_pageviews", ["date"], ["project", "article"])
    raw = store.read_appended("raw", "raw_pageviews")
    series = dumps.title_hourly_views(dumps.watched(raw, _watchlist(spark, root), project="en.wikipedia"))
    return store.write_snapshot(series, "stage", "watchlist_hourly_pageviews").orderBy("ts_utc", "article")


def partitioned_raw_write(spark: SparkSession, root: str, ingested_at=None) -> DataFrame:
    """Parsed non-English rows stored partitioned by date, clustered by project, article."""
    rows = dumps.prefix_filter(_parsed(spark, root)).drop("file_name")
    rows = dump_loads.with_ingested_at(rows, ingested_at or dump_loads.utc_now())
    store = common.table_store(spark, "partitioned_raw_write")
    return store.write_snapshot(rows, "raw", "raw_pageviews", partition_by=["date"], sort_within=["project", "article"]).select(
        *dumps.RAW_PAGEVIEW_COLUMNS
    )


def table_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Create, load, reset, drop and re-create the raw pageviews table.

    Each step is applied to a table in a new store and reported with whether
    the table exists afterwards and how many rows it holds; the loads parse
    every landed dump line.
    """
    store = common.table_store(spark, "table_lifecycle")
    layer, name = "raw", "raw_pageviews"
    schema = "project string, article string, views bigint, date date, hour bigint, ingested_at timestamp"
    rows = dump_loads.with_ingested_at(dumps.prefix_filter(_parsed(spark, root)).drop("file_name"), dump_loads.utc_now())
    steps = [
        ("create_if_absent", lambda: store.create_if_absent(layer, name, schema)),
        ("append", lambda: store.append(rows, layer, name, ["date"], ["project", "article"])),
        ("create_if_absent", lambda: store.create_if_absent(layer, name, schema)),
        ("reset", lambda: store.reset(layer, name)),
        ("append", lambda: store.append(rows, layer, name, ["date"], ["project", "article"])),
        ("drop", lambda: store.drop(layer, name)),
        ("create_if_absent", lambda: store.create_if_absent(layer, name, schema)),
    ]
    report = []
    for i, (action, run) in enumerate(steps, start=1):
        run()
        table = store.read(layer, name)
        count = table.count() if table is not None else None
        report.append((i, action, f"{layer}.{name}", table is not None, count))
    return spark.createDataFrame(report, "step int, action string, table_name string, table_exists boolean, row_count bigint")


def title_surge_scan(spark: SparkSession, root: str, manifest_id: int | None = None) -> DataFrame:
    """How every title in one manifest's dump files responded to the manifest's event, all projects."""
    manifest_id = manifest_id if manifest_id is not None else _manifest_id(spark, root, MAIN_MANIFEST_NAME)
    manifests, lines = _manifests(spark, root), _lines(spark, root)
    every = dump_loads.manifest_rows(manifests, lines, manifest_id, prefix=None)
    hour = F.timestamp_add("HOUR", F.col("hour"), F.col("date").cast("timestamp"))
    rows = every.select("project", "article", hour.alias("hour_ts"), "views")
    # An hour counts if its file has any line, even a malformed one.
    landed = lines.select("file_name").distinct().join(dumps.listed_names(manifests, manifest_id), F.col("file_name") == F.col("filename"))
    hours = [r[0] for r in landed.select(F.unix_micros(hour)).distinct().collect()]
    event = manifests.filter(F.col("manifest_id") == manifest_id).select(F.unix_micros(F.date_trunc("hour", dumps.manifest_event_time()))).first()[0]
    return title_surges(rows, hours if event is not None else [], event or 0)


def dump_api_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Hourly views of every pulled title from the dump files beside those from the API."""
    hour = F.timestamp_add("HOUR", F.col("hour"), F.col("date").cast("timestamp")).alias("hour_ts")
    lines = _lines(spark, root)
    landed = dumps.file_calendar(lines.select("file_name").distinct()).filter("name_valid").select(hour).distinct()
    dumped = dumps.parse_lines(dumps.decode_lines(lines)).filter(F.col("hour").isNotNull()).select("project", "article", "views", hour)
    pulls = common.pulls(spark, root, ["project", "article", "hour_ts", "views", "agent", "access", "ingest_time"])
    pulled = series_dedup(pulls.filter((F.col("agent") == "user") & (F.col("access") == "all-access")))
    return reconciled_hours(pulled, dumped, landed)
