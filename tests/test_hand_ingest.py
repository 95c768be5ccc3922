"""A worked ingest example with hand-made tables, and table-level properties of the jobs."""

from datetime import datetime, timedelta, timezone
from email.utils import format_datetime

from pyspark.sql import functions as F

from jobsift import schemas
from jobsift.plans import analyse, scrape
from jobsift.sources.tables import read_jobs, read_metros

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def rfc(minutes):
    return format_datetime(at(minutes), usegmt=True)


def hit(key, minutes):
    return (key, f"title {key}", "co", "Town, ST", f"page/{key}", rfc(minutes), 1.0, 2.0, "s", False, False)


def stored(key, minutes, titles, locations):
    return (key, f"title {key}", "co", "Town, ST", f"page/{key}", at(minutes), 1.0, 2.0, "s", False, False,
            titles, locations, True, "<p>x</p>", "unknown")


def write_case(spark, folder):
    # Made-up postings and search pages for the test: pages of two hits, dates in minutes.
    jobs = [stored("k1", 100, ["ml"], ["A"]), stored("k2", 300, ["de"], ["B"])]
    pages = [
        (1, 0, "ml", "A", 0, 6, None, at(1000), [hit("k5", 150), hit("k4", 120)]),
        (1, 0, "ml", "A", 2, 6, None, at(1001), [hit("k3", 110), hit("k0", 90)]),
        (1, 0, "ml", "A", 4, 6, None, at(1002), [hit("k9", 80), hit("k8", 70)]),
        (1, 1, "ml", "B", 0, 4, None, at(1003), [hit("k2", 300), hit("k5", 155)]),
        (1, 1, "ml", "B", 2, 4, None, at(1004), [hit("k6", 140), hit("k6", 139)]),
    ]
    runs = [(1, "scrape", "ml", ["A", "B"], at(999), False)]
    spark.createDataFrame(jobs, schemas.JOBS).write.parquet(f"{folder}/jobs.parquet")
    spark.createDataFrame(pages, schemas.SEARCH_RESPONSES).write.parquet(f"{folder}/search_responses.parquet")
    spark.createDataFrame(runs, schemas.SEARCH_RUNS).write.parquet(f"{folder}/search_runs.parquet")


def test_worked_example(spark, scratch_dir):
    write_case(spark, scratch_dir)
    out = {r.jobkey: r for r in scrape.incremental_ingest(spark, scratch_dir, work_dir=f"{scratch_dir}/w").collect()}
    got = {k: (r.posted_at.replace(tzinfo=timezone.utc) if r.posted_at.tzinfo is None else r.posted_at,
               r.search_title, r.search_location, r.finished_processing) for k, r in out.items()}
    assert got == {
        "k0": (at(90), ["ml"], ["A"], False),
        "k3": (at(110), ["ml"], ["A"], False),
        "k4": (at(120), ["ml"], ["A"], False),
        "k1": (at(100), ["ml"], ["A"], True),
        "k2": (at(300), ["de", "ml"], ["B"], True),
        "k5": (at(150), ["ml"], ["A", "B"], False),
        "k6": (at(139), ["ml"], ["B"], False),
    }
    summary = scrape.ingest_run_summary(spark, scratch_dir, work_dir=f"{scratch_dir}/w").first()
    assert (summary.pages_landed, summary.pages_admitted, summary.new_postings, summary.known_postings) == (5, 4, 5, 1)
    # Replaying the run on its own output changes nothing.
    replay_dir = f"{scratch_dir}/replay"
    scrape.incremental_ingest(spark, scratch_dir, work_dir=f"{scratch_dir}/w").write.parquet(f"{replay_dir}/jobs.parquet")
    for name in ["search_responses", "search_runs"]:
        spark.read.parquet(f"{scratch_dir}/{name}.parquet").write.parquet(f"{replay_dir}/{name}.parquet")
    again = scrape.incremental_ingest(spark, replay_dir, work_dir=f"{replay_dir}/w")
    first = spark.read.parquet(f"{replay_dir}/jobs.parquet")
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_summary_counts_admitted_pages_of_skipped_searches(spark, scratch_dir):
    # Made-up pages for the test: the second search has an unreadable date on an admitted page.
    broken = hit("k7", 500)[:5] + ("no date",) + hit("k7", 500)[6:]
    pages = [
        (1, 0, "ml", "A", 0, 2, None, at(1000), [hit("k5", 150), hit("k4", 120)]),
        (1, 1, "ml", "B", 0, 2, None, at(1001), [hit("k6", 140), broken]),
        (1, 2, "ml", "C", 0, None, "refused", at(1002), None),
    ]
    spark.createDataFrame([stored("k1", 100, ["ml"], ["A"])], schemas.JOBS).write.parquet(f"{scratch_dir}/jobs.parquet")
    spark.createDataFrame(pages, schemas.SEARCH_RESPONSES).write.parquet(f"{scratch_dir}/search_responses.parquet")
    runs = spark.createDataFrame([(1, "scrape", "ml", ["A", "B", "C"], at(999), False)], schemas.SEARCH_RUNS)
    runs.write.parquet(f"{scratch_dir}/search_runs.parquet")
    assert [tuple(row) for row in scrape.ingest_run_summary(spark, scratch_dir).collect()] == [(1, 3, 2, 3, 2, 2, 2, 0)]


def test_keys_stay_unique_and_provenance_only_grows(spark, sf001, scratch_dir):
    before = read_jobs(spark, sf001)
    after = scrape.incremental_ingest(spark, sf001, work_dir=f"{scratch_dir}/w")
    assert after.groupBy("jobkey").count().where("count > 1").count() == 0
    grown = before.alias("b").join(after.alias("a"), "jobkey").where(
        (F.slice("a.search_title", 1, F.size("b.search_title")) != F.col("b.search_title"))
        | (F.slice("a.search_location", 1, F.size("b.search_location")) != F.col("b.search_location"))
    )
    assert grown.count() == 0


def test_inside_and_outside_metros_cover_every_posting_once(spark, sf001):
    inside = analyse.nearest_metro(spark, sf001).where(F.col("metro").isNotNull()).select("jobkey")
    outside = analyse.outside_metros(spark, sf001).select("jobkey")
    keys = read_jobs(spark, sf001).select("jobkey")
    assert inside.join(outside, "jobkey").count() == 0
    assert inside.unionByName(outside).exceptAll(keys).count() == 0
    assert keys.exceptAll(inside.unionByName(outside)).count() == 0


def test_counts_sum_to_totals(spark, sf001):
    per_metro = {}
    for r in analyse.counts_with_totals(spark, sf001).collect():
        per_metro.setdefault(r.metro, []).append(r)
    for group in per_metro.values():
        assert sum(r.n for r in group) == group[0].total


def test_metro_table_of_any_size_gives_the_same_metros(spark, sf001):
    from jobsift.operators import metros as M

    jobs = read_jobs(spark, sf001).select("jobkey", "latitude", "longitude")
    metros = read_metros(spark, sf001)
    far = spark.range(12_000).selectExpr(
        "cast(100 + id as int) metro_ord", "'Far' metro", "-80.0 - id / 1500 metro_lat", "cast(id % 90 as double) metro_lon"
    )
    few = M.assign_nearest_metro(jobs, metros)
    many = M.assign_nearest_metro(jobs, metros.unionByName(far))
    assert few.where("metro_ord is not null").count() > 0
    assert few.exceptAll(many).count() == 0 and many.exceptAll(few).count() == 0
