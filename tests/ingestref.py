"""A brute-force, row-by-row ingest in plain Python, for comparison with the Spark jobs."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
RFC = re.compile(r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d{2}) (%s) (\d{4}) (\d{2}):(\d{2}):(\d{2}) GMT" % "|".join(MONTHS))
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})")
PLAIN = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})")


def parse_date(text):
    if text is None:
        return None
    try:
        m = RFC.fullmatch(text)
        if m:
            _, d, mon, y, h, mi, s = m.groups()
            return datetime(int(y), MONTHS.index(mon) + 1, int(d), int(h), int(mi), int(s), tzinfo=timezone.utc)
        m = ISO.fullmatch(text)
        if m:
            y, mo, d, h, mi, s, z = m.groups()
            tz = timezone.utc
            if z != "Z":
                sign = 1 if z[0] == "+" else -1
                tz = timezone(sign * timedelta(hours=int(z[1:3]), minutes=int(z[4:6])))
            return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=tz).astimezone(timezone.utc)
        m = PLAIN.fullmatch(text)
        if m:
            y, mo, d, h, mi, s = m.groups()
            return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=timezone.utc)
    except ValueError:
        return None
    return None


def _utc(ts):
    if ts is None:
        return None
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def load(base_dir):
    jobs = pq.read_table(f"{base_dir}/jobs.parquet").to_pylist()
    pages = pq.read_table(f"{base_dir}/search_responses.parquet").to_pylist()
    runs = pq.read_table(f"{base_dir}/search_runs.parquet").to_pylist()
    return jobs, pages, runs


def marks(table):
    out = {}
    for row in table.values():
        for t in set(x for x in (row["search_title"] or []) if x is not None):
            for loc in set(x for x in (row["search_location"] or []) if x is not None):
                p = _utc(row["posted_at"])
                if p is not None and ((t, loc) not in out or out[(t, loc)] is None or p > out[(t, loc)]):
                    out[(t, loc)] = p
                else:
                    out.setdefault((t, loc), None)
    return out


def apply_run(table, run_pages):
    """Merge one run's page rows into ``table`` (dict jobkey -> row) in place; returns counts."""
    distinct = {}
    for p in run_pages:
        distinct.setdefault((p["request_ord"], p["result_start"]), p)
    searches = {}
    for (ro, rs), p in distinct.items():
        searches.setdefault(ro, []).append(p)
    current_marks = marks(table)
    admitted = []
    for ro, pages in searches.items():
        if any(p["error"] is not None for p in pages):
            continue
        if any(parse_date(h["date"]) is None for p in pages for h in (p["results"] or [])):
            continue
        page0 = [p for p in pages if p["result_start"] == 0]
        total = page0[0]["totalResults"] if page0 else None
        mark = current_marks.get((pages[0]["search_title"], pages[0]["search_location"]))
        for p in sorted(pages, key=lambda p: p["result_start"]):
            results = p["results"] or []
            first = parse_date(results[0]["date"]) if results else None
            ok = (
                p["error"] is None
                and total is not None
                and p["result_start"] < total
                and (mark is None or (first is not None and first > mark))
            )
            if not ok:
                break
            for pos, h in enumerate(results):
                admitted.append((ro, p["result_start"], pos, p["search_title"], p["search_location"], h))
    best = {}
    prov = {}
    for ro, rs, pos, title, loc, h in admitted:
        key = h["jobkey"]
        if key is None:
            continue
        rank = (-ro, rs, pos)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, h)
        prov.setdefault(key, []).append((ro, title, loc))
    new = known = 0
    for key, (rank, h) in best.items():
        searches_in_order = sorted(set(prov[key]))
        titles, locs = [], []
        for _, t, loc in searches_in_order:
            if t not in titles:
                titles.append(t)
            if loc not in locs:
                locs.append(loc)
        if key in table:
            known += 1
            row = table[key]
            st = list(row["search_title"] or [])
            sl = list(row["search_location"] or [])
            row["search_title"] = st + [t for t in titles if t not in st]
            row["search_location"] = sl + [loc for loc in locs if loc not in sl]
        else:
            new += 1
            table[key] = {
                "jobkey": key,
                "jobtitle": h["jobtitle"],
                "company": h["company"],
                "formatted_location": h["formatted_location"],
                "url": h["url"],
                "posted_at": parse_date(h["date"]),
                "latitude": h["latitude"],
                "longitude": h["longitude"],
                "snippet": h["snippet"],
                "sponsored": h["sponsored"],
                "expired": h["expired"],
                "search_title": titles,
                "search_location": locs,
                "finished_processing": False,
                "html_posting": None,
                "degree_classification": None,
            }
    return new, known


def incremental(base_dir, order_key="requested_at"):
    jobs, pages, runs = load(base_dir)
    table = {r["jobkey"]: dict(r) for r in jobs}
    by_run = {}
    for p in pages:
        by_run.setdefault(p["run_id"], []).append(p)
    if order_key == "requested_at":
        when = {r["run_id"]: _utc(r["requested_at"]) for r in runs}
    else:
        when = {}
        for p in pages:
            t = _utc(p["landed_at"])
            when[p["run_id"]] = max(when.get(p["run_id"], t), t)
    far = datetime.max.replace(tzinfo=timezone.utc)
    order = sorted(by_run, key=lambda r: (when.get(r) or far, r))
    counts = {}
    for run in order:
        counts[run] = apply_run(table, by_run[run])
    return table, counts
