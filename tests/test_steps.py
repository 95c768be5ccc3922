"""Building blocks run on their own agree with the jobs that compose them."""

from pyspark.sql import functions as F

from jobsift.plans import enrich, scrape, steps
from jobsift.sources.tables import read_jobs
from tests.frames import normalise


def test_posting_init_and_append_cover_all_landed_runs(spark, sf001, scratch_dir):
    stored = read_jobs(spark, sf001).select("jobkey")
    merged = scrape.incremental_ingest(spark, sf001, work_dir=f"{scratch_dir}/all")
    fresh = merged.join(stored, "jobkey", "left_anti")
    assert normalise(steps.posting_init(spark, sf001).collect()) == normalise(fresh.collect())
    appended = steps.jobs_append(spark, sf001, out_dir=f"{scratch_dir}/append")
    assert appended.count() == read_jobs(spark, sf001).count() + fresh.count()


def test_jobs_update_is_the_changed_rows_of_enrichment(spark, sf001, scratch_dir):
    before = read_jobs(spark, sf001).where(~F.col("finished_processing")).select("jobkey")
    after = enrich.enrich_pending(spark, sf001, out_dir=f"{scratch_dir}/e").join(before, "jobkey", "left_semi")
    changed = after.where("finished_processing").select("jobkey", "html_posting", "degree_classification", "finished_processing")
    assert normalise(steps.jobs_update(spark, sf001).collect()) == normalise(changed.collect())
