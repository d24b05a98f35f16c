"""Paged extraction: parallel chains with a pluggable page fetcher, and the replay over captured pages."""

import os

from keelson.plans.runs import paged_extract_replay
from keelson.sources.extract import paged_extract


def _fetcher():
    # A made-up source for the test: three chains, one of which fails on its second page.
    pages = {("a", None): ("p0", "c1"), ("a", "c1"): ("p1", "c2"), ("a", "c2"): ("p2", None),
             ("b", None): ("q0", "x1"), ("c", "saved"): ("r5", None)}

    def fetch(chain, cursor):
        if chain["chain"] == "b" and cursor == "x1":
            raise ConnectionError("made-up outage")
        body, nxt = pages[(chain["chain"], cursor)]
        return {"body": body, "next_cursor": nxt}
    return fetch


def test_chains_walk_in_parallel_and_failures_stay_local(spark):
    chains = spark.createDataFrame(
        [("t1", "hubspot", "a", "L1", None, 0), ("t1", "hubspot", "b", "L2", None, 0),
         ("t2", "hubspot", "c", "L3", "saved", 5)],
        "organisation_id string, service string, chain string, load_id string, cursor string, first_page_no int")
    rows = sorted((r.chain, r.page_no, r.body, r.error is not None) for r in paged_extract(chains, _fetcher())
                  .collect())
    assert rows == [("a", 0, "p0", False), ("a", 1, "p1", False), ("a", 2, "p2", False),
                    ("b", 0, "q0", False), ("b", 1, None, True), ("c", 5, "r5", False)]


def test_chains_end_when_a_cursor_comes_back(spark):
    # A made-up source for the test, whose second page leads back to itself. A missing page number counts as 0.
    def fetch(chain, cursor):
        return {"body": f"{chain['chain']} {cursor}", "next_cursor": "again" if chain["chain"] == "loop" else None}

    chains = spark.createDataFrame([("t1", "hubspot", "loop", "L1", None, None), ("t1", "hubspot", "short", "L1", None, 3)],
                                   "organisation_id string, service string, chain string, load_id string, cursor string, first_page_no int")
    rows = sorted((r.chain, r.page_no, r.body, r.error) for r in paged_extract(chains, fetch, partitions=1).collect())
    assert rows == [("loop", 0, "loop None", None), ("loop", 1, "loop again", None), ("loop", 2, None, "ValueError: cursor again repeats"), ("short", 3, "short None", None)]


def test_replay_reaches_the_pages_a_direct_walk_reaches(spark, data_dir):
    import duckdb
    base = os.path.join(data_dir, "sf0.001")
    got = {(r.load_id, r.chain, r.page_no) for r in paged_extract_replay(spark, base).collect()}
    idx = duckdb.sql(f"""SELECT load_id, object_name, page_no, min(cursor), min(next_cursor)
                         FROM '{base}/crm_pages.parquet' GROUP BY ALL""").fetchall()
    runs = dict(duckdb.sql(f"SELECT load_id, max(json_extract_string(cursor, '$.after')) "
                           f"FROM '{base}/load_runs.parquet' WHERE service = 'hubspot' GROUP BY load_id").fetchall())
    chains = {}
    for load, obj, page, cur, nxt in idx:
        chains.setdefault((load, obj), []).append((page, cur, nxt))
    want = set()
    for (load, obj), rows in chains.items():
        if load not in runs:
            continue
        rows.sort()
        by_cursor = {}
        for page, cur, _ in rows:
            by_cursor.setdefault(cur, page)
        nexts = {p: n for p, _, n in rows}
        # a run resumes at the page its saved cursor fetched, else at its first page
        page, seen = by_cursor.get(runs[load], rows[0][0]) if runs[load] else rows[0][0], set()
        while page not in seen:
            seen.add(page)
            nxt = nexts[page]
            if nxt is None or nxt not in by_cursor:
                break
            page = by_cursor[nxt]
        want |= {(load, obj, p) for p in seen}
    assert got == want
