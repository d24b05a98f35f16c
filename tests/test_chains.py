"""Cursor-chain walking against a direct walk of small hand-built chains."""

from keelson.operators.chains import walk_chains


def _direct(pages):
    out = {}
    chains = {}
    for chain, page_no, cursor, nxt in pages:
        chains.setdefault(chain, []).append((page_no, cursor, nxt))
    for chain, rows in chains.items():
        rows.sort()
        by_cursor = {}
        for page_no, cursor, _ in rows:
            if cursor is not None and cursor not in by_cursor:
                by_cursor[cursor] = page_no
        next_of = {p: n for p, _, n in rows}
        seen, dangling, cycle, cur = set(), None, False, rows[0][0]
        while True:
            if cur in seen:
                cycle = True
                break
            seen.add(cur)
            nxt = next_of[cur]
            if nxt is None:
                break
            if nxt not in by_cursor:
                dangling = nxt
                break
            cur = by_cursor[nxt]
        out[chain] = (len(rows), len(seen), len(rows) - len(seen), dangling, cycle)
    return out


def test_walk_matches_direct_walk(spark):
    # Chains made up for the test: straight, dangling link, cycle, resumed, single page, self loop.
    pages = [
        ("straight", 0, None, "a"), ("straight", 1, "a", "b"), ("straight", 2, "b", None),
        ("dangling", 0, None, "a"), ("dangling", 1, "a", "zz"), ("dangling", 2, "q", None),
        ("cycle", 0, None, "a"), ("cycle", 1, "a", "b"), ("cycle", 2, "b", "a"), ("cycle", 3, "x", None),
        ("resumed", 3, "saved", "c"), ("resumed", 4, "c", None), ("resumed", 7, "other", None),
        ("single", 0, None, None),
        ("self", 0, "s", "s"),
    ]
    # a long chain, to need several doubling rounds
    pages += [("long", i, None if i == 0 else f"c{i}", f"c{i + 1}" if i < 40 else None) for i in range(41)]
    df = spark.createDataFrame(pages, "chain string, page_no int, cursor string, next_cursor string")
    got = {r.chain: (r.pages, r.reachable, r.orphans, r.dangling_cursor, r.cycle)
           for r in walk_chains(df, ["chain"]).collect()}
    assert got == _direct(pages)


def test_audit_matches_direct_walk_on_tables(spark, data_dir):
    import os

    import duckdb

    from keelson.plans.runs import cursor_chain_audit
    base = os.path.join(data_dir, "odd")
    rows = duckdb.sql(f"""
        SELECT service || '|' || load_id || '|' || chain, page_no,
               min(cursor), min(next_cursor)
        FROM (SELECT 'hubspot' AS service, load_id, object_name AS chain, page_no, cursor, next_cursor
              FROM '{base}/crm_pages.parquet'
              UNION ALL
              SELECT 'slack', load_id, channel_id, page_no, cursor, next_cursor FROM '{base}/chat_messages.parquet')
        GROUP BY ALL""").fetchall()
    expected = _direct(rows)
    got = {f"{r.service}|{r.load_id}|{r.chain}": (r.pages, r.reachable, r.orphans, r.dangling_cursor, r.cycle)
           for r in cursor_chain_audit(spark, base).collect()}
    assert got == expected
