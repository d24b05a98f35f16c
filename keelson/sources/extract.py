"""Paged extraction: walk many independent cursor chains in parallel, emitting raw pages.

Each chain (a tenant and object, or a channel) is serial by nature - the next
cursor comes from the previous page - so chains are spread over tasks and each
task walks its chains page by page with a caller-supplied ``fetch_page``. A
failing chain, or one whose cursor comes back, ends with an error page and the
other chains finish. The output
is the raw page table that the page scanners read; write it before using it
twice, since a source API is not repeatable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

# Raw page envelope: one row per fetched page.
RAW_PAGE_DDL = (
    "organisation_id string, service string, chain string, load_id string, page_no int, cursor string, "
    "next_cursor string, body string, error string"
)
CHAIN_COLUMNS = ["organisation_id", "service", "chain", "load_id", "cursor", "first_page_no"]


def paged_extract(chains: DataFrame, fetch_page: Callable[[dict, str | None], dict],
                  partitions: int | None = None) -> DataFrame:
    """Walk every chain of ``chains`` from its saved cursor.

    ``chains`` has CHAIN_COLUMNS (``cursor`` NULL = from the start).
    ``fetch_page(chain, cursor)`` returns ``{"body": str, "next_cursor": str | None}``
    and may raise; it runs on executors, so it must be picklable.
    """
    columns = [c.split()[0] for c in RAW_PAGE_DDL.split(", ")]

    def walk(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for chain in pdf.to_dict("records"):
                cursor, first_page = chain["cursor"], chain["first_page_no"]
                page_no, seen = 0 if pd.isna(first_page) else int(first_page), set()
                while True:
                    base = {k: chain[k] for k in ("organisation_id", "service", "chain", "load_id")}
                    try:
                        if cursor in seen:
                            raise ValueError(f"cursor {cursor} repeats")
                        seen.add(cursor)
                        page = fetch_page(chain, cursor)
                    except Exception as exc:  # the chain stops here; the other chains go on
                        out.append({**base, "page_no": page_no, "cursor": cursor, "next_cursor": None,
                                    "body": None, "error": f"{type(exc).__name__}: {exc}"})
                        break
                    nxt = page.get("next_cursor") or None
                    out.append({**base, "page_no": page_no, "cursor": cursor, "next_cursor": nxt,
                                "body": page.get("body"), "error": None})
                    if nxt is None:
                        break
                    cursor, page_no = nxt, page_no + 1
            yield pd.DataFrame(out, columns=columns)

    n = partitions or int(chains.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chains.select(*CHAIN_COLUMNS).repartition(n, "organisation_id", "service", "chain", "load_id")
    return spread.mapInPandas(walk, RAW_PAGE_DDL)
