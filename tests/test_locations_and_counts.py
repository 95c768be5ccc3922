"""Location list storage, approximate distinct counts and the scrape command end to end."""

import pytest

from jobsift.plans import enrich, locations, scrape
from jobsift.sources.tables import read_pages
from tests.frames import duck_rows, normalise


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_location_list_is_stored_once_and_round_trips(spark, sf001, scratch_dir, fmt):
    target = f"{scratch_dir}/locations"
    first = locations.locations_materialize(spark, sf001, target=target, fmt=fmt).collect()
    cols, want = duck_rows(
        sf001, "SELECT name || ', ' || coalesce(subcountry, '') FROM gazetteer WHERE country = 'United States'"
    )
    assert normalise(first) == normalise(want)
    # A stored list is served as stored, even when asked for another country.
    again = locations.locations_materialize(spark, sf001, target=target, country="Nowhere", fmt=fmt).collect()
    assert normalise(again) == normalise(first)


def test_csv_keeps_commas_quotes_and_padding(spark, scratch_dir):
    # Made-up labels with the awkward characters a gazetteer can hold.
    labels = ['"Washington, D.C.", District', "Nowhere, ", "  Padded ,  Town  ", 'Quote "inside", X']
    df = spark.createDataFrame([(x,) for x in labels], "location string")
    df.write.options(**locations.CSV_OPTIONS).csv(f"{scratch_dir}/l")
    back = spark.read.schema(locations.LOCATION_LIST).options(**locations.CSV_OPTIONS).csv(f"{scratch_dir}/l")
    assert sorted(r.location for r in back.collect()) == sorted(labels)


def test_scrape_task_is_merge_then_enrichment_and_reruns_change_nothing(spark, sf001, scratch_dir):
    merged = scrape.incremental_ingest(spark, sf001, work_dir=f"{scratch_dir}/merge")
    want = enrich.enrich_table(spark, merged, read_pages(spark, sf001), f"{scratch_dir}/want")
    got = scrape.scrape_task(spark, sf001, work_dir=f"{scratch_dir}/task")
    assert normalise(got.collect()) == normalise(want.collect())
    again = scrape.scrape_task(spark, sf001, work_dir=f"{scratch_dir}/task")
    assert normalise(again.collect()) == normalise(got.collect())
