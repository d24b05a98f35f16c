"""Quality rules for documents, applied as a short-circuit cascade.

A document is kept if no rule rejects it, so the order of the rules changes the
cost alone. Their costs and selectivities are estimated on a sample, and rules
that reject most for their cost come first; later rules are then evaluated only
for documents that earlier ones let pass.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
WORD_BREAK = "[\\x20\\x09-\\x0D]+"


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts of words, characters and repetitions of the whole text; a null text has none.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in windows of three that occur more than once,
    first occurrences included. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    inner = F.btrim(text, F.lit(SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    measured = docs.withColumns({
        "_words": F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, WORD_BREAK)),
        "_lines": lines,
    })
    # Equal windows meet when sorted by their hash; each is kept with its position.
    windows = F.transform("_words", lambda word, k: F.struct(
        F.xxhash64(word, F.get("_words", k + 1), F.get("_words", k + 2)).alias("h"), k.alias("k")))
    n_windows = F.greatest(F.size("_words") - 2, F.lit(0))
    measured = measured.withColumn("_windows", F.sort_array(F.slice(windows, F.lit(1), n_windows)))
    repeated = F.filter(
        F.transform("_windows", lambda w, k: F.when((w["h"] == F.get("_windows", k - 1)["h"]) | (w["h"] == F.get("_windows", k + 1)["h"]), w["k"])),
        lambda k: k.isNotNull())
    measured = measured.withColumn("_at", F.sort_array(repeated))
    # A window adds three words, or as many as lie before the next repeated window.
    covered = F.aggregate(F.transform("_at", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("_at", k + 1) - at, F.lit(3)))),
                          F.lit(0), lambda total, n: total + n)
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.translate(text, SPACE, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": covered,
    }
    # Through a generator no later filter is pushed, which would compute the arrays again for each of their elements.
    row = F.array(F.struct(*(value.cast("bigint").alias(name) for name, value in measures.items())))
    return measured.select(*(c for c in docs.columns if c not in measures), F.inline_outer(row))


def too_short_or_repetitive() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def prose_rules(text_col: str = "text") -> dict[str, Column]:
    """Rules by name for measured documents; each is true for a document to reject."""
    text, words = F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.col("n_words")
    n_chars = F.col("word_chars")
    return {
        "symbols": 10 * F.col("n_symbols") > words,
        "word_length": (n_chars < 2 * words) | (n_chars > 20 * words),
        "repeated_lines": (F.col("n_dup_lines") >= 3) & (F.col("n_dup_lines") > 0.3 * (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1)),
        "exclamations": F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))) > 0.3 * words,
        "capitals": F.length(F.regexp_replace(text, "[^\\p{Lu}]+", "")) > 0.5 * n_chars,
    }


def cascade_order(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules by falling rejections per second on measured sample rows."""
    def timed(rule: Column) -> tuple[float, float]:
        job = sample.agg(F.avg(rule.cast("double")))
        job.first()
        began = time.perf_counter()
        rejected = job.first()[0] or 0.0
        return rejected, time.perf_counter() - began

    base = timed(F.lit(False))[1]
    found = {name: timed(rule) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -found[name][0] / max(found[name][1] - base, 1e-3))


def apply_cascade(measured: DataFrame, rules: dict[str, Column], order: list[str]) -> DataFrame:
    """Add ``rejected_by``, the first rule in ``order`` that rejects the document, or null."""
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rules[name], F.lit(name)).otherwise(verdict)
    return measured.withColumn("rejected_by", verdict)


def judge(docs: DataFrame, text_col: str = "text", sample_rows: int = 2000) -> DataFrame:
    """Measure every document and add ``base_failed`` and ``kept``.

    About ``sample_rows`` rows, chosen at random, decide the order of the rules
    and never a document. Null and empty texts have no words and fail. Every
    row is judged on its own, whatever repeats; columns named like the new ones
    are replaced.
    """
    rules = prose_rules(text_col)
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = text_measures(docs.sample(share, 11).select(text_col), text_col).persist()
    try:
        order = cascade_order(sample, rules)
    finally:
        sample.unpersist()
    measured = text_measures(docs, text_col).withColumn("base_failed", too_short_or_repetitive())
    return apply_cascade(measured, rules, order).withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
