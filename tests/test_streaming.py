"""Streaming jobs: fed in several arriving files, stopped and resumed, they equal the batch jobs."""

import shutil

import pyarrow.parquet as pq
import pytest

from jobsift.plans import analyse, enrich
from jobsift.streaming import counts_stream, enrich_stream, ingest_stream
from tests import ingestref
from tests.frames import normalise

STATIC = ["jobs", "metros", "gazetteer", "search_runs", "posting_pages", "search_responses"]


def land_in_parts(src: str, dst: str, table: str, order_col: str, parts: int) -> None:
    """Copy the other tables, and write ``table`` as ``parts`` files in ``order_col`` order."""
    for name in STATIC:
        if name != table:
            shutil.copy(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    rows = pq.read_table(f"{src}/{table}.parquet").sort_by(order_col)
    step = -(-rows.num_rows // parts)
    for i in range(parts):
        pq.write_table(rows.slice(i * step, step), f"{dst}/{table}-{i:03d}.parquet")


def same(a, b):
    return normalise(a.collect()) == normalise(b.collect())


def test_degree_counts_stream_equals_batch(spark, sf001, scratch_dir):
    land_in_parts(sf001, scratch_dir, "jobs", "jobkey", 3)
    got = counts_stream.degree_counts_stream(spark, scratch_dir, f"{scratch_dir}/work", max_files_per_trigger=1)
    assert same(got, analyse.degree_metro_counts(spark, sf001))


def test_enrich_stream_equals_batch(spark, sf001, scratch_dir):
    land_in_parts(sf001, scratch_dir, "posting_pages", "fetched_at", 3)
    got = enrich_stream.enrich_stream(spark, scratch_dir, f"{scratch_dir}/work", max_files_per_trigger=1)
    want = enrich.enrich_pending(spark, sf001, out_dir=f"{scratch_dir}/batch")
    assert same(got, want)


@pytest.mark.parametrize("parts", [1, 3])
def test_ingest_stream_equals_row_by_row_merge_in_landing_order(spark, sf001, scratch_dir, parts):
    land_in_parts(sf001, scratch_dir, "search_responses", "landed_at", parts)
    got = ingest_stream.ingest_stream(spark, scratch_dir, f"{scratch_dir}/work", max_files_per_trigger=1)
    want_table, _ = ingestref.incremental(sf001, order_key="landed_at")
    cols = list(next(iter(want_table.values())).keys())
    want = [tuple(r[c] for c in cols) for r in want_table.values()]
    assert normalise(got.select(*cols).collect()) == normalise(want)
