"""Following cursor chains without gathering a chain into one task.

A captured chain is a set of pages, each with the cursor that fetched it and
the next cursor it returned. Walking it from its first page is inherently
sequential, so it is done by pointer doubling: with the jump table
``J_k(v) = succ^(2^k)(v)``, the set of pages visited within ``2^(k+1)`` steps is
``P_(k+1) = P_k ∪ J_k(P_k)``. Both the visited set and the jump table are
distributed joins; ``ceil(log2(longest chain)) + 1`` rounds visit every
reachable page. Lineage is cut every round with ``checkpoint()`` (into the
session's shared checkpoint folder), so long chains do not grow the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _k(keys, prefix):
    return [F.col(k).alias(f"{prefix}{k}") for k in keys]


def _on(left, right, keys, lp, rp):
    cond = None
    for k in keys:
        c = left[f"{lp}{k}"] == right[f"{rp}{k}"]
        cond = c if cond is None else cond & c
    return cond


def successors(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Each page's next page: the lowest-numbered page of the same chain whose cursor is its next cursor.

    Output: keys, page_no, to (NULL when the chain ends or the link leads nowhere), next_cursor.
    """
    pages = pages.select(*keys, "page_no", "cursor", "next_cursor")
    by_cursor = pages.filter(F.col("cursor").isNotNull()).groupBy(*keys, "cursor").agg(
        F.min("page_no").alias("to"))
    p = pages.alias("p")
    b = by_cursor.select(*_k(keys, "b_"), F.col("cursor").alias("b_cursor"), "to")
    return p.join(b, _on(p, b, keys, "", "b_") & (F.col("p.next_cursor") == b.b_cursor), "left").select(
        *[F.col(f"p.{k}") for k in keys], F.col("p.page_no"), F.col("to"), F.col("p.next_cursor"))


def visit_chains(succ: DataFrame, starts: DataFrame, keys: list[str], longest: int) -> DataFrame:
    """Pages reachable from each chain's start page (keys, page_no), by pointer doubling."""
    rounds = max(1, int(longest).bit_length() + 1)
    jump = succ.select(*keys, "page_no", "to")
    visited = starts.select(*keys, "page_no")
    for _ in range(rounds):
        v = visited.alias("v")
        j = jump.select(*_k(keys, "j_"), F.col("page_no").alias("j_page"), F.col("to").alias("j_to"))
        reached = v.join(j, _on(v, j, keys, "", "j_") & (F.col("v.page_no") == j.j_page)).filter(
            F.col("j_to").isNotNull()).select(*[F.col(f"v.{k}") for k in keys], F.col("j_to").alias("page_no"))
        visited = visited.unionByName(reached).distinct().checkpoint()
        a = jump.alias("a")
        c = jump.select(*_k(keys, "c_"), F.col("page_no").alias("c_page"), F.col("to").alias("c_to"))
        jump = a.join(c, _on(a, c, keys, "", "c_") & (F.col("a.to") == c.c_page), "left").select(
            *[F.col(f"a.{k}") for k in keys], F.col("a.page_no"), F.col("c_to").alias("to")).checkpoint()
    return visited


def longest_chain(pages: DataFrame, keys: list[str]) -> int:
    """Pages in the longest chain: one number, which bounds the doubling rounds."""
    return pages.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def walk_chains(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Walk every chain from its lowest page.

    ``pages``: one row per (keys..., page_no) with ``cursor`` and ``next_cursor``.
    The step from a page goes to the lowest-numbered page of the same chain
    whose cursor equals its next cursor. Returns per chain: pages, reachable
    (pages visited), orphans, dangling_cursor (the next cursor no page has, if
    the walk ended on one) and cycle (the walk met a page twice).
    """
    pages = pages.select(*keys, "page_no", "cursor", "next_cursor")
    succ = successors(pages, keys).checkpoint()
    starts = pages.groupBy(*keys).agg(F.min("page_no").alias("page_no"))
    visited = visit_chains(succ, starts, keys, longest_chain(pages, keys))
    ends = visited.join(succ, keys + ["page_no"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reachable"),
        F.count_if(F.col("to").isNull()).alias("_ends"),
        F.max(F.when(F.col("to").isNull(), F.col("next_cursor"))).alias("dangling_cursor"))
    sizes = pages.groupBy(*keys).agg(F.count(F.lit(1)).alias("pages"))
    out = sizes.join(ends, keys, "left")
    return out.select(
        *keys, F.col("pages").cast("int").alias("pages"), F.col("reachable").cast("int").alias("reachable"),
        (F.col("pages") - F.col("reachable")).cast("int").alias("orphans"), "dangling_cursor",
        (F.col("_ends") == 0).alias("cycle"))
