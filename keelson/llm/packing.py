"""Packing of tokenized documents into training sequences by cutting-stock column generation.

Documents longer than a sequence fill whole sequences; what remains of each is
one piece. Only the histogram of piece lengths, whose size a sequence bounds,
decides which lengths share a sequence: a linear program over filling patterns,
whose columns a knapsack dynamic program prices. Documents are then ranked
within their length class and take the places of the patterns in that order.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.files import written
from keelson.llm.pieces import encoder

PIECE = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
SALTS = 256


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut them every ``capacity`` ids; one row per piece.

    A null or empty text has its end id only. The checksum is of the piece's ids
    as little-endian unsigned 32-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for k, text in enumerate(batch.column(1).to_pylist()):
                ids = memoryview(coder.encode(text) + end)
                n = len(ids) // 4
                rows += [(k, at, min(capacity, n - at), zlib.crc32(ids[4 * at:4 * (at + capacity)]), n) for at in range(0, n, capacity)]
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(columns[0])), *(pa.array(c) for c in columns[1:])],
                                             ["id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, f"id {kind}, {PIECE}").withColumnRenamed("id", id_col)


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of ``capacity`` (unbounded knapsack): its value and how often it takes each size."""
    best, took = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = int(np.searchsorted(sizes, room, "right"))
        if fits:
            reached = best[room - sizes[:fits]] + values[:fits]
            k = int(reached.argmax())
            if reached[k] > best[room] + 1e-12:
                best[room], took[room] = reached[k], k
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room:
        if took[room] < 0:
            room -= 1
        else:
            pattern[took[room]] += 1
            room -= sizes[took[room]]
    return float(best[capacity]), pattern


def fractional_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Column generation: patterns (as columns) and how often each is used, within ``gap`` of the least sequences."""
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ demand
    for _ in range(50 * len(sizes)):
        prices = inverse.sum(axis=0)
        value, column = best_pattern(np.maximum(prices, 0), sizes, capacity)
        # Prices divided by the value are feasible, which bounds the optimum from below.
        if value <= 1 + gap:
            break
        change = inverse @ column
        rising = change > 1e-9
        ratios = np.where(rising, used / np.where(rising, change, 1), np.inf)
        out = int(ratios.argmin())
        step = ratios[out]
        used = np.maximum(used - step * change, 0)
        used[out] = step
        patterns[:, out] = column
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return patterns.astype(np.int64), used


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Whole-number patterns that hold exactly the pieces of a histogram ``{size: count}``: ``({size: copies}, times)``.

    The fractional solution is rounded down; the few pieces left, less than one
    sequence for each pattern, are placed first-fit in order of falling size.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    left = np.array([histogram[s] for s in sizes.tolist()])
    patterns, used = fractional_patterns(sizes, left.astype(float), capacity)
    plan: list[tuple[dict[int, int], int]] = []
    for pattern, times in zip(patterns.T, np.floor(used + 1e-9).astype(np.int64).tolist()):
        times = min([times, *(left[pattern > 0] // pattern[pattern > 0]).tolist()])
        if times:
            plan.append(({int(s): int(n) for s, n in zip(sizes, pattern) if n}, int(times)))
            left = left - times * pattern
    open_sequences: list[list[int]] = []
    room: list[int] = []
    for size, count in zip(sizes[::-1].tolist(), left[::-1].tolist()):
        for _ in range(count):
            at = next((k for k, free in enumerate(room) if free >= size), len(room))
            if at == len(room):
                open_sequences.append([])
                room.append(capacity)
            open_sequences[at].append(size)
            room[at] -= size
    return plan + [(dict(Counter(sizes_in)), 1) for sizes_in in open_sequences]


def pack(pieces: DataFrame, capacity: int = 2048, step: int = 8, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` ids.

    Lengths count in units of ``step`` ids while patterns are sought, so a
    sequence can lose up to ``step - 1`` ids for each piece in it. Every row
    keeps its place once, repeated rows and null ids included; an empty table
    gives an empty result.
    """
    spark = pieces.sparkSession
    size = F.ceil(F.col("length") / step).cast("int")
    # Equal lengths may be a large part of all rows, so ranks are found in salted parts of each class.
    pieces = written(pieces.withColumn("_size", size).withColumn("_salt", F.pmod(F.hash(id_col, "start"), F.lit(SALTS))), "pieces")
    counts = pieces.groupBy("_size", "_salt").agg(F.count("*").alias("_n"))
    histogram = {r[0]: r[1] for r in counts.groupBy("_size").agg(F.sum("_n")).collect()}
    places, sequence, taken = [], 0, Counter()
    for pattern, times in plan_patterns(histogram, capacity // step):
        for unit, copies in pattern.items():
            places.append((unit, taken[unit], taken[unit] + copies * times, copies, sequence))
            taken[unit] += copies * times
        sequence += times
    places = spark.createDataFrame(places, "_size int, _from bigint, _to bigint, _copies int, _sequence bigint")

    before = Window.partitionBy("_size").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_size", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_size", "_salt").orderBy(id_col, "start", "ids_crc32")
    ranked = (pieces.withColumn("_row", F.row_number().over(within) - 1).join(bases, ["_size", "_salt"])
              .withColumn("_rank", F.col("_row") + F.col("_base")))
    # Its size is bounded by the number of length classes, not by the corpus.
    placed = ranked.join(F.broadcast(places), "_size").where("_rank >= _from and _rank < _to")
    placed = placed.withColumn("sequence_id", F.col("_sequence") + F.expr("(_rank - _from) div _copies"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), id_col, "start", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    kept = [c for c in pieces.columns if c not in ("_size", "_salt")]
    return placed.select(*kept, "sequence_id", F.coalesce(F.sum("length").over(order), F.lit(0)).alias("offset"))
