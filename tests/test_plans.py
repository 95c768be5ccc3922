"""Physical-plan checks: pruned scans, pushed filters, and no shuffle of postings for metros."""

from jobsift.plans import analyse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _with_nodes_above(plan: str):
    """Each line of a plan tree with the lines of the nodes it feeds."""
    above: list[tuple[int, str]] = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, node) for d, node in above if d < depth]
        yield line, [node for _, node in above]
        above.append((depth, line))


def test_analysis_never_reads_the_page_html(spark, sf001, scratch_dir):
    for df in [
        analyse.degree_report(spark, sf001, out_dir=f"{scratch_dir}/r"),
        analyse.bar_series(spark, sf001),
        analyse.degree_metro_counts(spark, sf001),
        analyse.all_titles_degree_report(spark, sf001),
    ]:
        df.collect()
        assert "html_posting" not in _plan(df)


def test_finished_filter_reaches_the_scan(spark, sf001):
    plan = _plan(analyse.degree_metro_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(finished_processing), EqualTo(finished_processing,true)" in plan


def test_nearest_metro_does_not_shuffle_postings(spark, sf001):
    df = analyse.nearest_metro(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan
    # Metro cells are grouped and broadcast; no exchange stands above the scan of the postings.
    scans = [above for node, above in _with_nodes_above(plan) if "FileScan" in node and "jobkey" in node]
    assert scans and not any("Exchange" in node for above in scans for node in above)
