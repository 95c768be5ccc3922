"""The command line runs the analyse command and named jobs, writing their results."""

from jobsift import cli
from jobsift.plans import analyse


def test_catalog_holds_the_jobs():
    catalog = cli.job_catalog()
    for name in ["degree_report", "incremental_ingest", "enrich_pending", "ingest_stream", "degree_label_model", "jobs_scan"]:
        assert name in catalog


def test_analyse_writes_bars_and_maps(spark, sf001, scratch_dir):
    cli.main(["analyse", "machine learning", "--tables", sf001, "--out", f"{scratch_dir}/o"], spark=spark)
    bars = spark.read.parquet(f"{scratch_dir}/o/bars")
    assert bars.count() == analyse.degree_report(spark, sf001).count()
    assert spark.read.parquet(f"{scratch_dir}/o/maps/map").count() > 0


def test_run_writes_a_named_job(spark, sf001, scratch_dir):
    cli.main(["run", "pending_count", "--tables", sf001, "--out", f"{scratch_dir}/p"], spark=spark)
    assert spark.read.parquet(f"{scratch_dir}/p").first().pending > 0
