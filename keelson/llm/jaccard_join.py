"""Exact similarity join of documents under the Jaccard distance of their word shingles.

Documents without a common shingle are all at distance 1, so pivots can only
separate documents that share some. Pivots are therefore elected among the
documents that share a rare shingle, and each document enters the region of
every pivot that it meets there; two similar documents always meet in one region.
A region joins by pivots too: whoever lies within the allowed distance of the
pivot is linked to it, and by the triangle inequality only documents outside,
and those near enough to the border, are handed to the next pivot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.components import components
from keelson.llm.files import written
from keelson.llm.shingles import shingle_sets

SKETCH_BITS, CHUNK = 18, 4096
FILTER_BITS = 1 << 26
SETS = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("print", pa.int64()), ("chunk", pa.int32()), ("counts", pa.binary())])


def _print_of(shingles: np.ndarray) -> int:
    """Fingerprint of a shingle set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _describe(docs: DataFrame, length: int) -> DataFrame:
    """Size and fingerprint of each document's set; each task adds its shingle counts in a table of fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            sizes, prints = [], []
            for shingles in shingle_sets(batch.column(1), length):
                np.add.at(counts, _buckets(shingles), 1)
                sizes.append(len(shingles))
                prints.append(_print_of(shingles) if len(shingles) else None)
            n = len(sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                                              pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], schema=SETS)
        if counts.any():
            parts = counts.reshape(-1, CHUNK)
            n = len(parts)
            yield pa.RecordBatch.from_arrays([pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
                                              pa.array(range(n), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], schema=SETS)

    return written(docs.mapInArrow(run, "id bigint, n_shingles bigint, print bigint, chunk int, counts binary"), "sets")


def _total_counts(described: DataFrame) -> np.ndarray:
    """The summed shingle counts of all tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["chunk", "counts"])

    rows = described.where("chunk is not null").select("chunk", "counts").repartition("chunk").mapInArrow(add, "chunk int, counts binary").collect()
    total = np.zeros((1 << SKETCH_BITS) // CHUNK * CHUNK, np.int64).reshape(-1, CHUNK)
    for row in rows:
        total[row.chunk] = np.frombuffer(row.counts, np.int64)
    return total.ravel()


def _rare_shingles(docs: DataFrame, length: int, counts: np.ndarray, percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as two similar sets cannot avoid to share: ``shingle, print, n, most``.

    All sets rank their shingles in one order. Two sets whose first common shingle
    is this one have nothing in common before it, so beside a set of size ``n``
    only sets of at most ``most`` shingles can still be similar.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            keys, prints, sizes, totals, limits = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), length):
                name = _print_of(shingles)
                if not len(shingles) or name in done:
                    continue
                if len(done) > 1_000_000:
                    done.clear()
                done.add(name)
                n = len(shingles) + (-percent * len(shingles)) // 100 + 1
                rarest = np.argsort(shared.value[_buckets(shingles)], kind="stable")[:n]
                keys.append(shingles[rarest].view(np.int64))
                prints.append(name)
                sizes.append(n)
                totals.append(len(shingles))
                limits.append((len(shingles) - np.arange(n)) * (100 + percent) // percent - len(shingles))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.repeat(np.array(prints, np.int64), sizes)),
                                                  pa.array(np.repeat(np.array(totals, np.int32), sizes)), pa.array(np.concatenate(limits).astype(np.int32))],
                                                 ["shingle", "print", "n", "most"])

    return docs.mapInArrow(run, "shingle bigint, print bigint, n int, most int")


def _part(shingles: np.ndarray, one_in: int) -> np.ndarray:
    """One in so many of all possible shingles, in half of their bits: what a set has of them bounds its similarity from above."""
    return np.unique((shingles[shingles & np.uint64(one_in - 1) == 0] >> np.uint64(32)).astype(np.uint32)).view(np.int32)


def _named_sets(docs: DataFrame, length: int, prints: DataFrame, one_in: int = 1) -> DataFrame:
    """``print, n, shingles`` of the sets whose fingerprints are in ``prints``, and of few others; ``n`` is the full size."""
    place = F.pmod("print", F.lit(FILTER_BITS))
    # A bitmap of fixed size tells tasks which sets are wanted; where two share a bit, a later join drops the one too many.
    parts = (prints.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect())
    wanted = np.zeros(FILTER_BITS // 8 + 4096, np.uint8)
    for row in parts:
        # Part 0 holds place 0 alone; part k ends with place 32768 k.
        at = (row.part - 1) * 4096 if row.part else len(wanted) - 4096
        wanted[at:at + 4096] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            found: dict[int, np.ndarray] = {}
            sizes: list[int] = []
            for shingles in shingle_sets(batch.column(1), length):
                name = _print_of(shingles)
                if len(shingles) and name not in done and name not in found and _is_set(shared.value, name % FILTER_BITS):
                    found[name] = _part(shingles, one_in) if one_in > 1 else shingles.view(np.int64)
                    sizes.append(len(shingles))
            done = found.keys() | (done if len(done) < 1_000_000 else set())
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(sizes, pa.int64()), pa.array(list(found.values()), kind)],
                                             ["print", "n", "shingles"])

    kind = pa.list_(pa.int32() if one_in > 1 else pa.int64())
    return docs.mapInArrow(run, f"print bigint, n bigint, shingles array<{'int' if one_in > 1 else 'bigint'}>").dropDuplicates(["print"])


def _is_set(bits: np.ndarray, place: int) -> bool:
    """Whether a place is marked; places count from 1 within parts, and place 0 lies in the last part."""
    at = place - 1 if place else FILTER_BITS
    return bool(bits[at >> 3] >> (at & 7) & 1)


def with_partner(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of a region could be similar to another one, judged by parts of them.

    Similar sets differ in few shingles, so no part of them differs in more.
    """
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    parts = np.array([len(s) for s in sets])
    ends = np.cumsum(parts)
    marks = np.zeros(len(numbers) + 1, np.int64)
    found = np.zeros(len(sets), bool)
    for k in range(len(sets)):
        if found[k]:
            continue
        own = numbers[ends[k] - parts[k]:ends[k]]
        marks[own] = 1
        running = np.append(0, np.cumsum(marks[numbers]))
        marks[own] = 0
        differ = parts + parts[k] - 2 * (running[ends] - running[ends - parts])
        total = sizes + sizes[k]
        possible = ((100 + percent) * differ <= (100 - percent) * total) & (100 * np.minimum(sizes, sizes[k]) >= percent * np.maximum(sizes, sizes[k]))
        possible[k] = False
        found |= possible
        found[k] = possible.any()
    return found


def join_region(names: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a region, each link between two similar sets."""
    links: list[tuple[int, int]] = []
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    marks = np.zeros(int(ids.max()) + 1, bool)
    label = np.arange(len(sets))
    left, allowed = np.arange(len(sets)), 1 - percent / 100
    while len(left) > 1 and (label[left] != label[left[0]]).any():
        pivot, left = left[0], left[1:]
        own = ids[ends[pivot] - sizes[pivot]:ends[pivot]]
        marks[own] = True
        starts = np.append(0, np.cumsum(sizes[left])[:-1])
        common = np.add.reduceat(marks[_parts(ids, ends, sizes, left)].astype(np.int32), starts)
        marks[own] = False
        union = sizes[left] + sizes[pivot] - common
        near = 100 * common >= percent * union
        for other in left[near]:
            if label[other] != label[pivot]:
                links.append((int(names[pivot]), int(names[other])))
                label[label == label[other]] = label[pivot]
        distance = 1 - common / union
        if near.all():
            break
        # A document near the pivot matters only to those outside that the triangle inequality lets it reach.
        reach = distance[~near].min() - allowed - 1e-9
        left = left[~near | (distance >= reach)]
    return links


def _parts(ids: np.ndarray, ends: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The shingle numbers of the chosen sets, one set after the other."""
    lengths = sizes[chosen]
    shift = np.repeat(ends[chosen] - np.cumsum(lengths), lengths)
    return ids[np.arange(len(shift)) + shift]


def _pivot_round(members: DataFrame, large: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Measure all members of large regions against a pivot: links found, and the members that the next pivot must see."""
    own = members.join(large.select("region"), "region")
    pivots = own.groupBy("region").agg(F.min("print").alias("pivot"))
    pivot_sets = pivots.join(sets, pivots.pivot == sets["print"]).select("region", "pivot", F.col("shingles").alias("pivot_shingles"))
    common = F.size(F.array_intersect("shingles", "pivot_shingles"))
    measured = written(own.join(sets, "print").join(pivot_sets, "region").where("print != pivot")
                       .select("region", "print", "pivot", common.alias("common"), (F.size("shingles") + F.size("pivot_shingles") - common).alias("union")), "distances")
    measured = measured.withColumn("near", 100 * F.col("common") >= percent * F.col("union")).withColumn("distance", 1 - F.col("common") / F.col("union"))
    outside = measured.where("not near").groupBy("region").agg((F.min("distance") - (1 - percent / 100) - 1e-9).alias("reach"))
    left = measured.join(outside, "region").where("not near or distance >= reach").select("region", "print")
    return measured.where("near").select(F.col("pivot").alias("a"), F.col("print").alias("b")), left


def similar_groups(docs: DataFrame, percent: int = 80, length: int = 5, id_col: str = "doc_id", text_col: str = "text",
                   largest_region: int = 2000) -> DataFrame:
    """Groups of documents that chains of similar pairs connect: ``n_shingles`` and ``component_id`` for every row.

    Two texts are similar when the intersection of their sets of ``length``-word
    shingles holds at least ``percent`` hundredths of their union; every such
    pair counts. ``component_id`` is the smallest id of the group. Texts that are
    null or have no words are alone. Equal texts share one set from the start.
    Rows with a null id take part and get the group's smallest id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = _describe(docs, length)
    rare = _rare_shingles(docs, length, _total_counts(described), percent)
    # The sets that hold a rare shingle are ranked by size. Where none so far reaches the next size, no similar pair lies across, and
    # a new region starts. Its first set is the pivot; the order is the same everywhere, so sets that share several shingles mostly share one pivot.
    by_size = Window.partitionBy("shingle").orderBy("n", "print")
    reached = F.max("most").over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    rare = rare.withColumn("starts", F.coalesce(reached < F.col("n"), F.lit(True)))
    pivot = F.last(F.when(F.col("starts"), F.col("print")), ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, 0))
    met = rare.withColumn("region", pivot).where("print != region").select("region", "print").distinct()
    met = written(met, "regions")
    members = met.union(met.select("region", F.col("region").alias("print")).distinct())
    sizes = members.groupBy("region").agg(F.count("*").alias("size"))
    large = sizes.where(F.col("size") > largest_region).select("region")

    def mark(region: pa.Table) -> pa.Table:
        lists = region.column("shingles").combine_chunks()
        parts = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
        return region.select(["region", "print"]).filter(pa.array(with_partner(region.column("n").to_numpy(), parts, percent)))

    # Most documents share a rare shingle by chance. Parts of their sets suffice to leave them out, if larger
    # than the share in which similar sets may differ.
    one_in = 8 if percent >= 85 else 4
    small = members.join(large, "region", "left_anti").join(_named_sets(docs, length, members.select("print"), one_in=one_in), "print")
    small = small.select("region", "print", "n", "shingles").groupBy("region").applyInArrow(mark, "region bigint, print bigint")
    members = written(small.union(members.join(large, "region").select("region", "print")), "regions")
    sets = written(_named_sets(docs, length, members.select("print")).drop("n"), "shingles")

    links, before = spark.createDataFrame([], "a bigint, b bigint"), None
    while True:
        sizes = members.groupBy("region").agg(F.count("*").alias("size"))
        large = sizes.where(F.col("size") > largest_region)
        now = large.agg(F.sum("size")).first()[0]
        if not now or before and now > 0.9 * before:
            break
        found, left = _pivot_round(members, large, sets, percent)
        links, before = links.union(found), now
        members = written(members.join(large, "region", "left_anti").select("region", "print").union(left), "regions")

    # A region that pivots no longer shrink is cut into blocks, and every two blocks meet in a task of their own.
    n = F.ceil(F.col("size") / largest_region).cast("int")
    blocks = members.join(sizes.select("region", n.alias("n")), "region").withColumn("own", F.pmod(F.xxhash64("print"), F.col("n")).cast("int"))
    blocks = blocks.select("region", "print", "own", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
    blocks = blocks.select("region", "print", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).join(sets, "print")

    def join(block: pa.Table) -> pa.Table:
        lists = block.column("shingles").combine_chunks()
        values, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())
        found = join_region(block.column("print").to_numpy(), np.split(values, ends[:-1]), percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    linked = components(links.union(blocks.groupBy("region", "i", "j").applyInArrow(join, "a bigint, b bigint")))
    rooted = (described.where("chunk is null").join(linked, F.col("print") == F.col("node"), "left")
              .select("id", "n_shingles", F.coalesce("component", "print").alias("root")))
    lowest = rooted.where("root is not null").groupBy("root").agg(F.min("id").alias("lowest"))
    return rooted.join(lowest, "root", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("lowest", "id").alias("component_id"))
