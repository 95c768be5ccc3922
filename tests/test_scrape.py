"""Ordered multi-run ingest against a brute-force, row-by-row merge."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobsift.plans import scrape
from tests import ingestref
from tests.frames import normalise


def _as_rows(table):
    cols = list(next(iter(table.values())).keys())
    return cols, [tuple(row[c] for c in cols) for row in table.values()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_ingest_matches_row_by_row_merge(spark, data_root, folder, scratch_dir):
    base = f"{data_root}/{folder}"
    want_table, _ = ingestref.incremental(base)
    cols, want = _as_rows(want_table)
    got = scrape.incremental_ingest(spark, base, work_dir=f"{scratch_dir}/ingest").select(*cols).collect()
    g, w = normalise(got), normalise(want)
    assert g == w, (list((g - w).items())[:3], list((w - g).items())[:3])


def test_restart_resumes_without_reapplying(spark, sf001, scratch_dir):
    work = f"{scratch_dir}/ingest"
    first = scrape.incremental_ingest(spark, sf001, work_dir=work)
    again = scrape.incremental_ingest(spark, sf001, work_dir=work)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_replaying_all_runs_changes_nothing(spark, sf001, scratch_dir):
    from jobsift.sources.tables import read_responses, read_runs

    first = scrape.incremental_ingest(spark, sf001, work_dir=f"{scratch_dir}/a")
    responses = read_responses(spark, sf001)
    order = scrape.run_order(responses, read_runs(spark, sf001))
    again, _, _ = scrape.ingest_in_order(spark, first, responses, order, f"{scratch_dir}/b")
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_run_summary_counts_match_row_by_row_merge(spark, sf001, scratch_dir):
    _, want = ingestref.incremental(sf001)
    rows = scrape.ingest_run_summary(spark, sf001, work_dir=f"{scratch_dir}/ingest").collect()
    got = {r.run_id: (r.new_postings, r.known_postings) for r in rows}
    assert got == {k: v for k, v in want.items()}
    for r in rows:
        assert r.pages_admitted <= r.pages_landed and r.skipped <= r.searches


def test_ingest_changes_match_row_by_row_merge(spark, sf001, scratch_dir):
    jobs, _, _ = ingestref.load(sf001)
    before = {r["jobkey"]: r for r in jobs}
    after, _ = ingestref.incremental(sf001)
    want = set()
    for key, row in after.items():
        if key not in before:
            want.add((key, "new", tuple(row["search_title"]), tuple(row["search_location"])))
            continue
        old = before[key]
        t = tuple(row["search_title"][len(old["search_title"]):])
        loc = tuple(row["search_location"][len(old["search_location"]):])
        if t or loc:
            want.add((key, "provenance", t, loc))
    got = {
        (r.jobkey, r.change, tuple(r.added_titles), tuple(r.added_locations))
        for r in scrape.ingest_changes(spark, sf001, work_dir=f"{scratch_dir}/w").collect()
    }
    assert got == want


def test_half_written_folders_do_not_block_a_restart(spark, sf001, scratch_dir):
    import shutil

    whole = scrape.incremental_ingest(spark, sf001, f"{scratch_dir}/whole")
    shutil.copytree(f"{scratch_dir}/whole", f"{scratch_dir}/cut")
    (merge,) = os.listdir(f"{scratch_dir}/cut/merges")
    for name in ("pages", "hits", "touchable", "base_marks", "changes"):
        (attempt,) = os.listdir(f"{scratch_dir}/cut/merges/{merge}/{name}")
        os.remove(f"{scratch_dir}/cut/merges/{merge}/{name}/{attempt}/_SUCCESS")
    for name in ("ledger", "jobs/000001"):
        (attempt,) = os.listdir(f"{scratch_dir}/cut/{name}")
        os.remove(f"{scratch_dir}/cut/{name}/{attempt}/_SUCCESS")
    again = scrape.incremental_ingest(spark, f"{sf001}", f"{scratch_dir}/cut")
    assert whole.exceptAll(again).count() == 0 and again.exceptAll(whole).count() == 0


def test_a_later_call_merges_only_the_runs_from_the_first_new_one_on(spark, sf001, scratch_dir):
    import shutil

    from jobsift.operators.ingest import marks
    from jobsift.sources.tables import read_jobs, read_responses, read_runs

    order = scrape.run_order(read_responses(spark, sf001), read_runs(spark, sf001))
    base, work = f"{scratch_dir}/tables", f"{scratch_dir}/work"
    os.mkdir(base)
    for name in ("jobs", "search_runs"):
        shutil.copy(f"{sf001}/{name}.parquet", f"{base}/{name}.parquet")

    def land(runs):
        rows = pq.read_table(f"{sf001}/search_responses.parquet").to_pandas()
        keep = pa.array(rows["run_id"].isin(runs))
        pq.write_table(pq.read_table(f"{sf001}/search_responses.parquet").filter(keep), f"{base}/search_responses.parquet")

    late = order[len(order) // 2]
    merged = []
    for runs in ([run for run in order[:-1] if run != late], [run for run in order if run != late], order):
        land(runs)
        store = scrape.merged_store(spark, base, work)
        merged.append([[run.run_id for run in applied] for _, applied in store.merges()])
        if len(merged) == 2:
            two_steps, marks_after_two = store.table(), store.marks()
    first = [run for run in order[:-1] if run != late]
    assert merged == [[first], [first, order[-1:]], [order]]
    cols, want = _as_rows(ingestref.incremental(sf001)[0])
    assert normalise(store.table().select(*cols).collect()) == normalise(want)
    recounted = marks(store.table())
    assert recounted.exceptAll(store.marks()).count() == 0 and store.marks().exceptAll(recounted).count() == 0
    land([run for run in order if run != late])
    at_once = scrape.merged_store(spark, base, f"{scratch_dir}/second").table()
    assert normalise(two_steps.collect()) == normalise(at_once.collect())
    assert normalise(marks_after_two.collect()) == normalise(marks(at_once).collect())
    # Provenance is sent to the bodies, not the other way round.
    from jobsift.plans.ordered_merge import with_changes

    changes = spark.read.parquet(f"{work}/changes/*/*")
    plan = with_changes(read_jobs(spark, base), changes)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_merge_of_one_title_and_some_locations(spark, sf001, scratch_dir):
    from pyspark.sql import functions as F

    from jobsift.sources.tables import read_jobs, read_responses

    title, location = (
        read_responses(spark, sf001).where("error is null").groupBy("search_title", "search_location").count()
        .orderBy(F.desc("count"), "search_title", "search_location").select("search_title", "search_location").first()
    )
    stored = read_jobs(spark, sf001)
    merged = scrape.incremental_ingest(spark, sf001, f"{scratch_dir}/w", title, [location])
    fresh = merged.join(stored.select("jobkey"), "jobkey", "left_anti").collect()
    assert merged.count() == stored.count() + len(fresh)
    assert fresh and all((r.search_title, r.search_location) == ([title], [location]) for r in fresh)
    nothing = scrape.incremental_ingest(spark, sf001, f"{scratch_dir}/n", "no such title", [location])
    assert nothing.exceptAll(stored.select(nothing.columns)).count() == 0 and nothing.count() == stored.count()
