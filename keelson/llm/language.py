"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Training follows the regularised leader coordinate by coordinate with an
elastic-net penalty, so most weights stay exactly zero. A temperature fitted on
rows kept apart from training turns scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None, longest: int = 3) -> tuple[np.ndarray, np.ndarray] | None:
    """Hashed n-grams of 1 to ``longest`` characters of the whole text and their counts; None without a letter.

    Lower case counts; whatever is no letter separates words, as one space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32)
    codes = np.concatenate(([32], codes[letter | np.append(letter[1:], False)], [32])).astype(np.uint32)
    grams, hashed = [], np.zeros(len(codes), np.uint32)
    for n in range(1, longest + 1):
        hashed = (hashed[:len(codes) - n + 1] ^ codes[n - 1:]) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        grams.append(hashed)
    counts = np.bincount(np.concatenate(grams) & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    """``weights`` has a row per n-gram bucket and one for the constant, a column per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray = field(repr=False)
    temperature: float = 1.0

    def features(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[grams]
        return (values / max(np.sqrt(values @ values), 1e-9)).astype(np.float32)

    def logits(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.features(grams, counts) @ self.weights[grams] + self.weights[-1]

    def predict(self, text: str | None) -> tuple[str, float]:
        counted = ngram_counts(text)
        if counted is None or not self.languages:
            return UNKNOWN, 0.0
        chances = softmax(self.logits(*counted) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit(examples: list[tuple[str, np.ndarray, np.ndarray]], passes: int = 3, rate: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> LanguageModel:
    """Fit on ``(language, n-grams, counts)``; every fifth example is kept apart for the temperature."""
    languages = sorted({lang for lang, _, _ in examples})
    seen_in = np.zeros(BUCKETS)
    for _, grams, _ in examples:
        seen_in[grams] += 1
    model = LanguageModel(languages, np.log((1 + len(examples)) / (1 + seen_in)) + 1, np.zeros((BUCKETS + 1, len(languages)), np.float32))
    order = np.random.default_rng(7).permutation(len(examples))
    apart, used = order[::5], np.delete(order, np.s_[::5])
    # Leader sums and squared gradients of each weight; a weight exists while its sum exceeds l1.
    sums, squares = np.zeros((2, BUCKETS + 1, len(languages)), np.float32)

    def weights_of(rows: np.ndarray) -> np.ndarray:
        z = sums[rows]
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(squares[rows])) / rate + l2))

    for _ in range(passes):
        for k in used:
            lang, grams, counts = examples[k]
            rows, values = np.append(grams, BUCKETS), np.append(model.features(grams, counts), np.float32(1))
            weights = weights_of(rows)
            error = softmax(values @ weights)
            error[languages.index(lang)] -= 1
            slope = np.outer(values, error)
            before = np.sqrt(squares[rows])
            squares[rows] += slope * slope
            sums[rows] += slope - (np.sqrt(squares[rows]) - before) / rate * weights
    model.weights = weights_of(np.arange(BUCKETS + 1)).astype(np.float32)
    if len(apart):
        logits = np.stack([model.logits(*examples[k][1:]) for k in apart])
        truth = np.array([languages.index(examples[k][0]) for k in apart])
        options = np.geomspace(0.05, 5, 60)
        # Of n rows without a fault the next may still hold one, so the true language never counts as certain.
        doubt = 1 / (len(truth) + 2)
        target = np.full(logits.shape, doubt / max(1, len(languages) - 1))
        target[np.arange(len(truth)), truth] = 1 - doubt
        losses = [-(target * np.log(softmax(logits / t) + 1e-12)).sum(axis=1).mean() for t in options]
        model.temperature = float(options[int(np.argmin(losses))])
    return model


def train(labelled: DataFrame, rows_per_language: int = 1000, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on about ``rows_per_language`` different texts of each language, chosen by their hash.

    This bound keeps the training set small whatever the size of the table, and
    however often a text is repeated it counts once. Rows without a language or
    a letter are left out; with no rows left the model knows no language and
    answers ``und``.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null").withColumn("hash", F.xxhash64("text"))
    shares = {r.lang: min(1.0, rows_per_language / r.n) for r in rows.groupBy("lang").agg(F.count_distinct("hash").alias("n")).collect()}
    if not shares:
        return LanguageModel([], np.ones(BUCKETS), np.zeros((BUCKETS + 1, 0)))
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    chosen = rows.where(F.pmod("hash", F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["lang", "hash"]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, counted) for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if (counted := ngram_counts(text))]
            yield pa.RecordBatch.from_arrays([pa.array([lang for lang, _ in found], pa.string()), pa.array([g.astype("<u2").tobytes() for _, (g, _) in found], pa.binary()),
                                              pa.array([n.astype("<u4").tobytes() for _, (_, n) in found], pa.binary())], ["lang", "grams", "counts"])

    examples = chosen.mapInArrow(count, "lang string, grams binary, counts binary").orderBy("lang", "grams", "counts").collect()
    return fit([(lang, np.frombuffer(grams, "<u2").astype(np.int64), np.frombuffer(counts, "<u4")) for lang, grams, counts in examples])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole text alone; ``und`` with score 0 for a text that is null or has no letter.

    Other columns, whatever their names, pass through; columns that are called
    like the two new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_found", predict(F.col(text_col).cast("string"))).select(*kept, "_found.lang_pred", "_found.score")
