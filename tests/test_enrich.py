"""Enrichment of the postings table: labelled pending rows, untouched finished rows, reruns."""

import pyarrow.parquet as pq

from jobsift.plans import enrich
from jobsift.sources.tables import read_jobs, read_pages
from tests import htmlref


def test_enrich_pending_rules(spark, sf001, scratch_dir):
    jobs = pq.read_table(f"{sf001}/jobs.parquet").to_pandas().set_index("jobkey")
    pages = pq.read_table(f"{sf001}/posting_pages.parquet").to_pandas().drop_duplicates("url").set_index("url")
    out = enrich.enrich_pending(spark, sf001, out_dir=f"{scratch_dir}/out").toPandas().set_index("jobkey")
    assert sorted(out.index) == sorted(jobs.index)
    for key, row in jobs.iterrows():
        new = out.loc[key]
        if row.finished_processing:
            assert new.finished_processing and new.html_posting == row.html_posting
            assert new.degree_classification == row.degree_classification
        elif row.url in pages.index:
            page = pages.loc[row.url]
            assert new.finished_processing
            assert new.html_posting == page.html
            assert new.degree_classification == htmlref.label(page.html)
        else:
            assert not new.finished_processing
            assert new.html_posting is None and new.degree_classification is None


def test_second_run_changes_nothing(spark, sf001, scratch_dir):
    first = enrich.enrich_table(spark, read_jobs(spark, sf001), read_pages(spark, sf001), f"{scratch_dir}/a")
    second = enrich.enrich_table(spark, first, read_pages(spark, sf001), f"{scratch_dir}/b")
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_label_refresh_rederives_only_stale_finished_labels(spark, sf001, scratch_dir):
    jobs = pq.read_table(f"{sf001}/jobs.parquet").to_pandas().set_index("jobkey")
    out = enrich.label_refresh(spark, sf001, out_dir=f"{scratch_dir}/r").toPandas().set_index("jobkey")
    assert sorted(out.index) == sorted(jobs.index)
    for key, row in jobs.iterrows():
        want = row.degree_classification
        if row.finished_processing and row.html_posting is not None:
            want = htmlref.label(row.html_posting)
        assert out.loc[key].degree_classification == want
        assert out.loc[key].html_posting == row.html_posting
