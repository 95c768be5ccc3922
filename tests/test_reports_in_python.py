"""Reports and commands without a SQL statement, against plain Python over the same tables."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from jobsift.functions.degrees import IGNORED_FORMS
from jobsift.operators.locations import DEFAULT_COUNTRY
from jobsift.plans import analyse, enrich, locations, scrape
from jobsift.sources.tables import read_jobs, read_pages, read_responses
from tests import htmlref, ingestref
from tests.frames import normalise


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggested_metros_are_the_greedy_choice(spark, data_root, folder):
    jobs = pq.read_table(f"{data_root}/{folder}/jobs.parquet").to_pylist()
    metros = pq.read_table(f"{data_root}/{folder}/metros.parquet").to_pylist()
    left = []
    for job in jobs:
        point = job["latitude"], job["longitude"]
        if None in point or not all(map(math.isfinite, point)) or point == (0, 0):
            continue
        if all(math.dist(point, (m["metro_lat"], m["metro_lon"])) >= 1 for m in metros):
            left.append((job["formatted_location"], point))
    towns = defaultdict(list)
    for town, point in left:
        towns[town].append(point)
    towns.pop(None, None)
    centres = {town: tuple(math.fsum(axis) / len(points) for axis in zip(*points)) for town, points in towns.items()}
    expected = []
    while len(expected) < 10 and left:
        reach = {town: sum(math.dist(point, centre) < 1 for _, point in left) for town, centre in centres.items()}
        town = min(reach, key=lambda town: (-reach[town], town))
        if not reach[town]:
            break
        expected.append((len(expected) + 1, town, *centres[town], reach[town]))
        left = [(name, point) for name, point in left if math.dist(point, centres[town]) >= 1]
    assert normalise(analyse.suggested_metros(spark, f"{data_root}/{folder}").collect()) == normalise(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ignored_forms_change_labels_as_if_they_were_evidence(spark, data_root, folder):
    base, expected = f"{data_root}/{folder}", Counter()
    for job in pq.read_table(f"{base}/jobs.parquet").to_pylist():
        if job["finished_processing"] and job["html_posting"] is not None:
            nodes, label = htmlref.text_nodes(job["html_posting"]), htmlref.label(job["html_posting"])
            for form, (level, pattern) in IGNORED_FORMS.items():
                if any(htmlref.has_word(node, pattern) for node in nodes):
                    evidence = {"undergrad": "<p>degree</p>", "ms": "<p>ms</p>", "phd": "<p>phd</p>"}[level]
                    expected[form, label, htmlref.label(f"{evidence}{job['html_posting']}")] += 1
    found = {(r.form, r.label, r.new_label): r.postings for r in enrich.ignored_degree_forms(spark, base).collect()}
    assert found == expected


def test_missed_postings_complete_the_merged_table(spark, sf001):
    merged, _ = ingestref.incremental(sf001)
    _, pages, _ = ingestref.load(sf001)
    pages = {(p["run_id"], p["request_ord"], p["result_start"]): p for p in pages}
    bad, hits = set(), defaultdict(list)
    for (run, search, _), page in pages.items():
        for hit in page["results"] or []:
            date = ingestref.parse_date(hit["date"])
            hits[hit["jobkey"]].append(((run, search), date))
            bad |= {(run, search)} if date is None else set()
        bad |= {(run, search)} if page["error"] is not None else set()
    expected = []
    for key, found in hits.items():
        if key is not None and key not in merged:
            newest = max((date for _, date in found if date), default=None)
            expected.append((key, len(found), newest, "skipped" if all(s in bad for s, _ in found) else "not_admitted"))
    result = scrape.missed_postings(spark, sf001)
    assert result.columns == ["jobkey", "hits", "newest_posted_at", "reason"]
    assert expected and normalise(result.collect()) == normalise(expected)


def test_report_changes_compare_two_reports(spark, sf001, scratch_dir):
    os.mkdir(f"{scratch_dir}/after")
    scrape.scrape_task(spark, sf001).write.parquet(f"{scratch_dir}/after/jobs.parquet")
    os.symlink(f"{sf001}/metros.parquet", f"{scratch_dir}/after/metros.parquet")
    expected = defaultdict(lambda: [0, 0])
    for i, base in enumerate((sf001, f"{scratch_dir}/after")):
        for row in analyse.degree_report(spark, base).collect():
            expected[row.degree_classification, row.metro][i] = row.n
    found = {(r.degree_classification, r.metro): [r.n_before, r.n_after] for r in scrape.report_changes(spark, sf001).collect()}
    assert found == expected and all(before <= after for before, after in found.values())


def test_scrape_command_merges_its_own_searches_only(spark, sf001, scratch_dir):
    title = read_responses(spark, sf001).groupBy("search_title").count().orderBy("count", ascending=False).first()[0]
    home = [row.location for row in locations.locations_materialize(spark, sf001, f"{scratch_dir}/l", DEFAULT_COUNTRY).collect()]
    by_default = scrape.scrape_command(spark, sf001, f"{scratch_dir}/a", title)
    by_name = scrape.scrape_command(spark, sf001, f"{scratch_dir}/b", title, home)
    assert normalise(by_default.collect()) == normalise(by_name.collect())
    merged = scrape.incremental_ingest(spark, sf001, f"{scratch_dir}/c", title, home)
    assert merged.count() > read_jobs(spark, sf001).count()
    expected = enrich.enrich_table(spark, merged, read_pages(spark, sf001), f"{scratch_dir}/d")
    assert normalise(by_default.collect()) == normalise(expected.collect())
    nothing = scrape.scrape_command(spark, sf001, f"{scratch_dir}/e", "no such title")
    assert normalise(nothing.collect()) == normalise(enrich.enrich_pending(spark, sf001).collect())


def test_half_written_location_list_does_not_block_the_next_call(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/locations"
    os.makedirs(f"{target}/000000-stopped")
    assert locations.locations_materialize(spark, sf001, target).count() > 0
