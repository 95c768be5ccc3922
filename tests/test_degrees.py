"""Degree rules: hand cases and a brute-force comparison with the standard HTML parser."""

import random
import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobsift.functions.degrees import classify_nodes, evidence
from jobsift.functions.html import raw_nodes, text_nodes
from jobsift.plans import enrich
from tests import htmlref

# Made-up page fragments for the test, each with the label the rules must give it.
HAND_CASES = [
    ("<p>BS in CS</p>", "undergrad"),
    ("<p>M.S. required</p>", "ms"),
    ("<p>Ph.D. preferred</p>", "phd"),
    ("<li>MS</li><li>PhD</li>", "ms/phd"),
    ("<p>No requirement</p>", "unknown"),
    ("", "unknown"),
    ("<p>BS/MS</p>", "ms"),
    ("<p>Master's degree</p>", "undergrad"),
    ("<p>Bachelor's or MSc; PhDs welcome</p>", "unknown"),
    ("<p>Ph. D.</p>", "unknown"),
    ("<p>MS Office</p>", "ms"),
    ("<p>10 ms latency</p>", "ms"),
    ("<script>var phd=1</script><style>.ms{}</style>", "unknown"),
    ("<SCRIPT type='x'>phd</SCRIPT><p>ok</p>", "unknown"),
    ("<p>x</p><script>never closed phd", "unknown"),
    ("<!-- PhD -->", "phd"),
    ('<a title="a > PhD">apply</a>', "unknown"),
    ("<b>Ph</b>D", "unknown"),
    ("<b>MS</b>c", "ms"),
    ("<p>éms</p>", "unknown"),
    ("<p>e\u0301ms</p>", "ms"),  # decomposed accent: a combining mark is not a letter
    ("<p>BS&nbsp;or&nbsp;MS</p>", "ms"),
    ("<p>&#77;S wanted</p>", "ms"),
    ("<p>P&amphD</p>", "unknown"),
    ("<p>GPA < 3 and MS > BS</p>", "ms"),
    ("<!DOCTYPE html><html><body>PHD</body></html>", "phd"),
    (None, None),
]


def test_hand_cases(spark):
    df = spark.createDataFrame(HAND_CASES, "html string, want string")
    rows = df.select("html", "want", classify_nodes(text_nodes(F.col("html"))).alias("got")).collect()
    wrong = [(r.html, r.got, r.want) for r in rows if r.got != r.want]
    assert not wrong


def test_hand_cases_match_stdlib_parser():
    for html, want in HAND_CASES:
        assert htmlref.label(html) == want, html


def test_evidence_keeps_whole_nodes_in_order(spark):
    df = spark.createDataFrame([("<p>BS or MS</p><p>PhD</p><p>degree</p>",)], "html string")
    row = df.select(evidence(text_nodes(F.col("html"))).alias("e")).first().e
    assert row.undergrad == ["BS or MS", "degree"]
    assert row.ms == ["BS or MS"]
    assert row.phd == ["PhD"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nodes_and_labels_match_stdlib_parser(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    pages = pq.read_table(f"{base}/posting_pages.parquet").to_pandas().drop_duplicates("url")
    want_nodes = {r.url: htmlref.text_nodes(r.html) for r in pages.itertuples()}
    got = {}
    for r in enrich.html_text_nodes(spark, base).collect():
        got.setdefault(r.url, []).append((r.pos, r.node))
    got_nodes = {u: [n for _, n in sorted(v)] for u, v in got.items()}
    assert [u for u in want_nodes if want_nodes[u] != got_nodes.get(u, [])] == []
    labels = {r.url: r.degree_classification for r in enrich.degree_classify(spark, base).collect()}
    want_labels = {r.url: htmlref.label(r.html) for r in pages.itertuples()}
    assert labels == want_labels


# The same rules as one pattern, which is slow on pages with many unclosed tags.
MARKUP = re.compile(
    r"<!--(.*?)-->|<(script|style)(?=[\s/>]).*?(?:</\2\s*>|\Z)"
    r"""|<[/!?]?[a-z][^'">]*(?:(?:"[^"]*"|'[^']*')[^'">]*)*>""",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)


def test_nodes_of_broken_pages_equal_those_of_one_pattern():
    draw = random.Random(2)
    parts = ["<!--", "-->", "<a ", "<b", ">", "'", '"', "</a>", "<script>", "</SCRIPT >", "<style/", "</style>", "x", " ", "<", "<!d"]
    for _ in range(20_000):
        page = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        expected, start = [], 0
        for markup in MARKUP.finditer(page):
            expected += [page[start : markup.start()], markup[1] or ""]
            start = markup.end()
        assert raw_nodes(page) == [node for node in [*expected, page[start:]] if node], page


@pytest.mark.parametrize("part, end", [("<!--", ""), ("<a ", ""), ("<a ", "\">"), ("<a 'x' ", "\">"), ("<a '\" ", ">'"), ("<script", "")])
def test_time_grows_with_the_length_of_a_broken_page(part, end):
    times = []
    for count in (40_000, 80_000):
        start = time.perf_counter()
        assert raw_nodes(part * count + end)
        times.append(time.perf_counter() - start)
    assert times[0] < 1 and times[1] < 4 * times[0] + 0.1


def test_odd_markup_keeps_its_text(spark):
    pages = [
        ("<a " + " ".join(f'x{i}="v"' for i in range(30_000)) + ">BS</a>", ["BS"]),
        ("<style-guide>BS degree</style-guide><p>PhD</p>", ["BS degree", "PhD"]),
        ("<p>a\u001fb\u001ec&amp;d</p>", ["a\u001fb\u001ec&d"]),
        ("<i>&amp;</i>" * 8_000, ["&"] * 8_000),
        (f"a&#{'0' * 5_000}65;<i>&#{'9' * 5_000};</i>", ["aA", "\ufffd"]),
        ("<style>x</style >y<script src='a'>z", ["y"]),
    ]
    rows = spark.createDataFrame(pages, "html string, want array<string>").withColumn("nodes", text_nodes("html")).collect()
    assert all(row["nodes"] == row["want"] for row in rows)


def test_date_text_with_a_line_break_is_unreadable(spark):
    from jobsift.functions.dates import parse_posted_at

    texts = [("Tue, 01 Sep 2026 08:30:00 GMT",), ("Tue, 01 Sep 2026 08:30:00 GMT\n",), ("2026-09-01 08:30:00\n",)]
    rows = spark.createDataFrame(texts, "date string").select(parse_posted_at(F.col("date")).alias("at")).collect()
    assert [row["at"] is None for row in rows] == [False, True, True]


def python_worker_peaks() -> dict[str, int]:
    """Peak memory in MB of each Python worker since the last call."""
    peaks = {}
    for process in Path("/proc").glob("[0-9]*"):
        try:
            if b"pyspark.daemon" in (process / "cmdline").read_bytes():
                peaks[process.name] = int(re.search(r"VmHWM:\s+(\d+)", (process / "status").read_text())[1]) >> 10
                (process / "clear_refs").write_text("5")
        except OSError:  # it has ended
            continue
    return peaks


def test_a_worker_holds_few_pages_at_a_time(spark):
    pages = spark.range(0, 6000, 1, 1).select(F.concat(F.lit("<p>"), F.repeat(F.lit("page "), 10_000), "id").alias("html"))
    python_worker_peaks()
    before = python_worker_peaks()
    assert pages.select(F.explode(text_nodes("html")).alias("node")).agg(F.sum(F.length("node"))).first()[0] > 300_000_000
    assert max(peak - before.get(worker, 0) for worker, peak in python_worker_peaks().items()) < 250
