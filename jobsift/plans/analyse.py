"""The analyse command and its datasets, as jobs over a folder of stored tables.

Every job reads only the columns it needs (never ``html_posting``), assigns metros without
shuffling postings, and aggregates before any window.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.functions.geo import DEFAULT_RADIUS, on_map
from jobsift.functions.styles import degree_color
from jobsift.functions.titles import ML_SEARCH_TITLE, ML_TITLE_PATTERN
from jobsift.operators import analysis as A
from jobsift.operators import metros as M
from jobsift.operators.coverage import best_towns
from jobsift.session import checkpoint_root, new_work_dir
from jobsift.sources.tables import read_jobs, read_metros, read_runs

log = logging.getLogger(__name__)

ANALYSIS_COLUMNS = ["jobkey", "jobtitle", "latitude", "longitude", "degree_classification", "search_title", "finished_processing"]


def _analysis_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_jobs(spark, base_dir).select(*ANALYSIS_COLUMNS)


def title_relevance_filter(spark: SparkSession, base_dir: str, pattern: str = ML_TITLE_PATTERN) -> DataFrame:
    """Whether each stored posting's title is relevant to a machine-learning search."""
    return A.title_relevance(read_jobs(spark, base_dir).select("jobkey", "jobtitle"), pattern)


def analysis_input(spark: SparkSession, base_dir: str, title: str = ML_SEARCH_TITLE) -> DataFrame:
    """Finished postings of one search title that the analysis counts."""
    return A.analysis_input(_analysis_jobs(spark, base_dir), title)


def planar_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance in degrees from every located posting to every metro centre."""
    jobs = read_jobs(spark, base_dir).select("jobkey", "latitude", "longitude")
    return M.distances_to_metros(jobs, read_metros(spark, base_dir))


def nearest_metro(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Each stored posting's closest metro strictly within ``radius``, or nulls."""
    jobs = read_jobs(spark, base_dir).select("jobkey", "latitude", "longitude")
    return M.assign_nearest_metro(jobs, read_metros(spark, base_dir), radius).select(
        "jobkey", "metro_ord", "metro", "distance"
    )


def outside_metros(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Stored postings with no metro in range, including those without usable coordinates."""
    jobs = read_jobs(spark, base_dir).select("jobkey", "latitude", "longitude")
    return (
        M.assign_nearest_metro(jobs, read_metros(spark, base_dir), radius)
        .where(F.col("metro_ord").isNull())
        .select("jobkey", "latitude", "longitude")
    )


def suggested_metros(
    spark: SparkSession, base_dir: str, count: int = 10, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Towns to add to the metros, so that the most postings now outside all of them get one; best first."""
    jobs = read_jobs(spark, base_dir).select("formatted_location", "latitude", "longitude")
    outside = M.assign_nearest_metro(jobs, read_metros(spark, base_dir), radius).where(F.col("metro_ord").isNull())
    return best_towns(outside.where(on_map(F.col("latitude"), F.col("longitude"))), count, radius)


def located_postings(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Postings without usable coordinates, placed at the median position of their town's other postings.

    ``neighbours`` counts the postings the position comes from. Where a town is null or has no located posting,
    it is 0 and position and metro are null. Towns are placed and given a metro before postings are joined to them.
    """
    jobs = read_jobs(spark, base_dir).select("jobkey", "formatted_location", "latitude", "longitude")
    located = on_map(F.col("latitude"), F.col("longitude"))
    towns = (
        jobs.where(located & F.col("formatted_location").isNotNull())
        .groupBy("formatted_location")
        .agg(F.count("*").alias("neighbours"), *[F.median(axis).alias(axis) for axis in ("latitude", "longitude")])
    )
    placed = M.assign_nearest_metro(towns, read_metros(spark, base_dir), radius)
    return (
        jobs.where(~located)
        .select("jobkey", "formatted_location")
        .join(placed, "formatted_location", "left")
        .select("jobkey", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "latitude", "longitude", "metro")
    )


def metros_in_range(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Postings within ``radius`` of two or more metros, metros listed nearest first."""
    jobs = read_jobs(spark, base_dir).select("jobkey", "latitude", "longitude")
    return M.overlapping_metros(jobs, read_metros(spark, base_dir), radius)


def _finished_assigned(spark: SparkSession, base_dir: str, radius: float) -> DataFrame:
    jobs = (
        read_jobs(spark, base_dir)
        .select("jobkey", "latitude", "longitude", "degree_classification", "finished_processing")
        .where(F.col("finished_processing") & F.col("degree_classification").isNotNull())
    )
    return A.metro_or_others(M.assign_nearest_metro(jobs, read_metros(spark, base_dir), radius))


def degree_metro_counts(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Finished postings per (degree label, metro) across all search titles, 'others' included."""
    return A.degree_metro_counts(_finished_assigned(spark, base_dir, radius))


def counts_with_totals(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """degree_metro_counts with each metro's total alongside."""
    counts = A.degree_metro_counts(_finished_assigned(spark, base_dir, radius))
    return A.with_metro_totals(counts).select("degree_classification", "metro", "n", "total")


def _assigned_input(spark: SparkSession, base_dir: str, title: str, radius: float) -> DataFrame:
    postings = A.analysis_input(_analysis_jobs(spark, base_dir), title)
    return M.assign_nearest_metro(postings, read_metros(spark, base_dir), radius)


def bar_series(spark: SparkSession, base_dir: str, title: str = ML_SEARCH_TITLE, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Stacked-bar dataset for one title with unmatched postings left out."""
    assigned = A.metro_or_others(_assigned_input(spark, base_dir, title, radius), include_others=False)
    return A.bar_dataset(A.degree_metro_counts(assigned))


def map_series(
    spark: SparkSession, base_dir: str, title: str = ML_SEARCH_TITLE, out_dir: str | None = None
) -> DataFrame:
    """Map dataset for one title; also written under ``out_dir`` partitioned by degree label."""
    points = A.map_points(A.analysis_input(_analysis_jobs(spark, base_dir), title))
    out_dir = out_dir or new_work_dir(spark, "map_series")
    points.write.partitionBy("degree_classification").parquet(out_dir)
    log.info("map dataset for %r written to %s", title, out_dir)
    return spark.read.schema(points.schema).parquet(out_dir).select(*points.columns)


def outside_map_series(
    spark: SparkSession, base_dir: str, title: str = ML_SEARCH_TITLE, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Map dataset for one title restricted to postings outside every metro."""
    return A.outside_points(_assigned_input(spark, base_dir, title, radius))


def degree_report(
    spark: SparkSession,
    base_dir: str,
    title: str = ML_SEARCH_TITLE,
    radius: float = DEFAULT_RADIUS,
    out_dir: str | None = None,
) -> DataFrame:
    """The analyse command: bar dataset for ``title`` (unmatched as 'others') plus both maps.

    The assigned analysis rows are checkpointed once to the shared folder, then the map
    dataset (partitioned by label) and the outside-metro dataset are written from that copy
    under ``out_dir``; the bar dataset is returned.
    """
    checkpoint_root(spark)
    out_dir = out_dir or new_work_dir(spark, "degree_report")
    assigned = _assigned_input(spark, base_dir, title, radius).checkpoint(eager=True)
    A.map_points(assigned).write.partitionBy("degree_classification").parquet(f"{out_dir}/map")
    A.outside_points(assigned).write.partitionBy("degree_classification").parquet(f"{out_dir}/outside_map")
    log.info("degree report for %r: map datasets written under %s", title, out_dir)
    return A.bar_dataset(A.degree_metro_counts(A.metro_or_others(assigned)))


def _assigned_finished(spark: SparkSession, base_dir: str, radius: float) -> DataFrame:
    """Finished postings with their nearest metro, computed once per posting (before any title split)."""
    jobs = _analysis_jobs(spark, base_dir).where(F.col("finished_processing"))
    return M.assign_nearest_metro(jobs, read_metros(spark, base_dir), radius)


def all_titles_degree_report(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """The bar datasets of every stored search title, in one pass over the postings."""
    postings = A.postings_by_title(_assigned_finished(spark, base_dir, radius))
    assigned = A.metro_or_others(postings)
    return A.bar_dataset(A.degree_metro_counts(assigned, ["search_title"]), ["search_title"])


def requested_reports(
    spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS, out_dir: str | None = None
) -> DataFrame:
    """Every requested analyse task at once: one bar dataset per analyse request, by run_id.

    Requests whose title matches no finished posting produce no rows; they are written to
    ``out_dir/failed`` and logged. Map datasets are written per request under ``out_dir``.
    """
    checkpoint_root(spark)
    out_dir = out_dir or new_work_dir(spark, "requested_reports")
    requests = (
        read_runs(spark, base_dir)
        .where(F.col("task") == "analyse")
        .select("run_id", F.col("job_title").alias("search_title"))
    )
    jobs = _analysis_jobs(spark, base_dir)
    found = (
        jobs.where(F.col("finished_processing"))
        .select(F.explode("search_title").alias("search_title"))
        .join(requests.select("search_title").distinct(), "search_title", "left_semi")
        .distinct()
    )
    failed = requests.join(found, "search_title", "left_anti")
    failed.write.parquet(f"{out_dir}/failed")
    n_failed = spark.read.parquet(f"{out_dir}/failed").count()
    if n_failed:
        log.warning("%d analyse request(s) failed: no finished posting has their title (see %s/failed)", n_failed, out_dir)

    assigned = A.postings_by_title(_assigned_finished(spark, base_dir, radius), requests).checkpoint(eager=True)
    by_request = assigned.join(requests, "search_title")
    (
        A.map_points(by_request, ["run_id"])
        .repartition("run_id", "degree_classification")
        .write.partitionBy("run_id", "degree_classification")
        .parquet(f"{out_dir}/map")
    )
    (
        A.outside_points(by_request, ["run_id"])
        .repartition("run_id", "degree_classification")
        .write.partitionBy("run_id", "degree_classification")
        .parquet(f"{out_dir}/outside_map")
    )
    bars = A.bar_dataset(A.degree_metro_counts(A.metro_or_others(assigned), ["search_title"]), ["search_title"])
    return bars.join(requests, "search_title").select(
        "run_id", "degree_classification", "metro", "n", "total", "metro_rank", "degree_rank", "color"
    )


def metro_degree_share(
    spark: SparkSession, base_dir: str, title: str = ML_SEARCH_TITLE, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Each label's share of a metro's counted postings, for comparing metros of different sizes.

    Rows and counts are those of the bar dataset of the analyse command ('others' included);
    share = n / total.
    """
    assigned = A.metro_or_others(_assigned_input(spark, base_dir, title, radius))
    counts = A.with_metro_totals(A.degree_metro_counts(assigned))
    return counts.select(
        "degree_classification", "metro", "n", "total", (F.col("n") / F.col("total")).alias("share")
    )


def _labelled_by_title(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The postings that the reports of all search titles count, once under each title, with some columns."""
    jobs = read_jobs(spark, base_dir).select("jobtitle", "search_title", "finished_processing", "degree_classification", *columns)
    return A.postings_by_title(jobs).where(F.col("degree_classification").isNotNull())


def degree_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month by month, each label's postings and share under each search title, and the share's change.

    Every month in which a title has postings lists all the title's labels, with 0 where a label is missing.
    """
    month = F.trunc(F.to_date("posted_at"), "month").alias("month")
    counts = _labelled_by_title(spark, base_dir, "posted_at").groupBy("search_title", month, "degree_classification").count()
    months = counts.select("search_title", "month").distinct()
    labels = counts.select("search_title", "degree_classification").distinct()
    key = ["search_title", "month", "degree_classification"]
    filled = months.join(labels, "search_title").join(counts, key, "left")
    n = F.coalesce("count", F.lit(0)).alias("n")
    shares = filled.select(*key, n).withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("search_title", "month")))
    before = F.lag("share").over(Window.partitionBy("search_title", "degree_classification").orderBy("month"))
    return shares.withColumn("change", F.col("share") - before)


# Tiles at level 0 are this many degrees wide; each level halves them.
TILE_DEGREES = 16
TILE_LEVELS = 10


def map_tiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Postings per search title, zoom level, grid cell and label: map data whose size a chart can draw.

    Written under ``out_dir`` by title and level, so that a chart reads only its own tiles. Postings are counted
    on the finest level; the others add up its cells.
    """
    finest = TILE_LEVELS - 1
    side = TILE_DEGREES / 2**finest
    on_map = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    postings = _labelled_by_title(spark, base_dir, "latitude", "longitude").where(on_map)
    x, y = F.floor(F.col("longitude") / side).alias("x"), F.floor(F.col("latitude") / side).alias("y")
    cells = postings.groupBy("search_title", "degree_classification", x, y).count()
    levels = cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(finest))))
    tiles = levels.groupBy(
        "search_title",
        "level",
        F.expr(f"shiftright(x, {finest} - level)").alias("cell_x"),
        F.expr(f"shiftright(y, {finest} - level)").alias("cell_y"),
        "degree_classification",
    ).agg(F.sum("count").alias("n"))
    tiles = tiles.withColumn("color", degree_color(F.col("degree_classification")))
    out_dir = out_dir or new_work_dir(spark, "map_tiles")
    shown = tiles.withColumns({"title": F.col("search_title"), "zoom": F.col("level")})
    shown.repartition("title", "zoom").write.partitionBy("title", "zoom").parquet(out_dir)
    log.info("map tiles written to %s", out_dir)
    return spark.read.schema(tiles.schema).parquet(out_dir).select(*tiles.columns)
