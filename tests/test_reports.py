"""Report failures: an unknown title fails clearly; failed requests are listed, the rest still run."""

import shutil
from datetime import datetime, timezone

import pytest

from jobsift import schemas
from jobsift.operators.analysis import NoFinishedPostings
from jobsift.plans import analyse


def test_unknown_title_fails_before_anything_is_written(spark, sf001, scratch_dir):
    with pytest.raises(NoFinishedPostings):
        analyse.degree_report(spark, sf001, title="no such search", out_dir=f"{scratch_dir}/r")


def test_failed_requests_are_listed_and_the_others_still_run(spark, sf001, scratch_dir):
    for name in ["jobs", "metros"]:
        shutil.copy(f"{sf001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    when = datetime(2026, 10, 1, tzinfo=timezone.utc)
    # Made-up analyse requests for the test: one known title, one nobody searched.
    runs = [(1, "analyse", "machine learning", None, when, False), (2, "analyse", "no such search", None, when, False)]
    spark.createDataFrame(runs, schemas.SEARCH_RUNS).write.parquet(f"{scratch_dir}/search_runs.parquet")
    out = f"{scratch_dir}/out"
    bars = analyse.requested_reports(spark, scratch_dir, out_dir=out)
    assert {r.run_id for r in bars.select("run_id").distinct().collect()} == {1}
    failed = spark.read.parquet(f"{out}/failed").collect()
    assert [(r.run_id, r.search_title) for r in failed] == [(2, "no such search")]
    single = analyse.degree_report(spark, scratch_dir, out_dir=f"{scratch_dir}/single")
    assert sorted(map(tuple, bars.drop("run_id").collect())) == sorted(map(tuple, single.collect()))
