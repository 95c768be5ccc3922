"""The jobs under test, by name, each a function of (spark, base_dir)."""

from jobsift.plans import analyse, enrich, locations, overview, scrape, steps

JOBS = {
    "title_relevance_filter": analyse.title_relevance_filter,
    "analysis_input": analyse.analysis_input,
    "planar_distance": analyse.planar_distance,
    "nearest_metro": analyse.nearest_metro,
    "outside_metros": analyse.outside_metros,
    "located_postings": analyse.located_postings,
    "metros_in_range": analyse.metros_in_range,
    "metro_degree_share": analyse.metro_degree_share,
    "label_refresh": enrich.label_refresh,
    "degree_metro_counts": analyse.degree_metro_counts,
    "counts_with_totals": analyse.counts_with_totals,
    "degree_report": analyse.degree_report,
    "bar_series": analyse.bar_series,
    "degree_trend": analyse.degree_trend,
    "map_tiles": analyse.map_tiles,
    "map_series": analyse.map_series,
    "outside_map_series": analyse.outside_map_series,
    "all_titles_degree_report": analyse.all_titles_degree_report,
    "requested_reports": analyse.requested_reports,
    "html_text_nodes": enrich.html_text_nodes,
    "degree_evidence": enrich.degree_evidence,
    "degree_classify": enrich.degree_classify,
    "reclassify_finished": enrich.reclassify_finished,
    "pending_count": enrich.pending_count,
    "attach_page_body": enrich.attach_page_body,
    "unfetched_pending": enrich.unfetched_pending,
    "backlog_by_search": enrich.backlog_by_search,
    "error_pages_classified": enrich.error_pages_classified,
    "enrich_pending": enrich.enrich_pending,
    "incremental_ingest": scrape.incremental_ingest,
    "ingest_run_summary": scrape.ingest_run_summary,
    "ingest_changes": scrape.ingest_changes,
    "scrape_task": scrape.scrape_task,
    "locations_materialize": locations.locations_materialize,
    "request_grid": locations.request_grid,
    "search_coverage": locations.search_coverage,
    "postings_per_search": overview.postings_per_search,
    "degree_mix_by_search": overview.degree_mix_by_search,
    "jobs_validation": overview.jobs_validation,
    "title_variants": overview.title_variants,
    "jobs_scan": steps.jobs_scan,
    "gazetteer_scan": steps.gazetteer_scan,
    "metro_dimension": steps.metro_dimension,
    "location_label": steps.location_label,
    "country_filter": steps.country_filter,
    "search_scope_filter": steps.search_scope_filter,
    "analysis_projection": steps.analysis_projection,
    "pending_filter": steps.pending_filter,
    "non_empty_guard": steps.non_empty_guard,
    "others_bucket": steps.others_bucket,
    "metro_total": steps.metro_total,
    "distinct_degree_metro": steps.distinct_degree_metro,
    "sort_by_total": steps.sort_by_total,
    "degree_order": steps.degree_order,
    "degree_style": steps.degree_style,
    "posting_init": steps.posting_init,
    "jobs_append": steps.jobs_append,
    "jobs_update": steps.jobs_update,
}
