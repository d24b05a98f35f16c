"""Phrases whose words stand together more often than chance would have it.

Texts become shards: streams of word numbers with a zero at every break. Phrases
grow by one word a pass. A phrase of n+1 words can only be frequent if both
phrases of n words in it are, so each pass pairs the numbers of neighbouring
frequent phrases, counts the pairs of a shard in a counting quotient filter,
merges the filters of all shards by key range and sends the numbers of the new
frequent phrases back to the shards that hold them. No step needs a list of all
words or phrases in one place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm import quotient_filter
from keelson.llm.files import written

SHARD_WORDS = 1 << 21  # words in one stream
RANGE_WORDS = 1 << 22  # words of the corpus for each key range that one task merges
NUMBERS = "array<struct<key:bigint,id:bigint>>"
BREAK = b"\xff"  # never part of UTF-8
BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)


class _Numbers(dict):
    """Numbers words in the order of their first use."""

    def __init__(self, numbers: Iterator[int]):
        super().__init__({BREAK: 0})
        self.numbers = numbers

    def __missing__(self, word: bytes) -> int:
        self[word] = number = next(self.numbers)
        return number


def _packed(stream: np.ndarray) -> bytes:
    """Compress a stream plane by plane: numbers are mostly small, so their high bytes are mostly zero."""
    return pa.compress(stream.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, "zstd"), np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.uint64)


def _shard(words: dict[str, _Numbers], stream: list[np.ndarray]) -> pa.RecordBatch:
    """One row: an id of its own, its distinct words with their counts, and the stream of their numbers."""
    numbers = np.concatenate(stream)
    known = [(lang, list(of_lang)[1:], list(of_lang.values())[1:]) for lang, of_lang in words.items()]
    keys = np.array([number for *_, found in known for number in found], np.int64)
    entries = pa.StructArray.from_arrays(
        [pa.array([lang for lang, found, _ in known for _ in found], pa.string()),
         pa.array([word for _, found, _ in known for word in found], pa.binary()).cast(pa.string()),
         pa.array(keys), pa.array(np.bincount(numbers, minlength=len(keys) + 1)[keys].astype(np.int64))], ["lang", "word", "key", "times"])
    return pa.RecordBatch.from_arrays(
        [pa.array([uuid.uuid4().int >> 65], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), entries),
         pa.array([len(numbers)], pa.int64()), pa.array([_packed(numbers)])], ["shard", "words", "size", "stream"])


def word_streams(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Shards of the texts; words are runs without blanks in pieces between punctuation marks or line ends, A-Z in lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, stream, size, numbers = {}, [], 0, count(1)
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                if lang not in words:
                    words[lang] = _Numbers(numbers)
                tokens = text.lower().translate(BREAKS).replace(BREAK, b" \xff ").split()
                tokens.append(BREAK)
                stream.append(np.fromiter(map(words[lang].__getitem__, tokens), np.int32, len(tokens)))
                size += len(tokens)
                if size >= SHARD_WORDS:
                    yield _shard(words, stream)
                    words, stream, size, numbers = {}, [], 0, count(1)
        if stream:
            yield _shard(words, stream)

    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary"))
    return rows.mapInArrow(run, "shard bigint, words array<struct<lang:string,word:string,key:bigint,times:bigint>>, size bigint, stream binary")


def _pairs(stream: np.ndarray, width: int) -> np.ndarray:
    """The packed pair of numbers at each place but the last, zero where one of them is missing."""
    first, second = stream[:-1], stream[1:]
    return np.where((first > 0) & (second > 0), first << np.uint64(width) | second, np.uint64(0))


def renumber(streams: DataFrame, numbers: DataFrame, width: int | None) -> DataFrame:
    """Streams of the phrases that ``numbers`` names for each shard; of neighbouring zeros one stays.

    Without a ``width`` the keys are the stream's own numbers, else packed pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, size, data, numbers in zip(*batch.columns):
                keys, ids = (column.to_numpy() for column in numbers.values.flatten())
                order = np.argsort(keys)
                keys, ids = keys[order], ids[order]
                stream = _unpacked(data.as_py(), size.as_py())
                asked = (stream if width is None else _pairs(stream, width)).view(np.int64)
                at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
                found = np.where(keys[at] == asked, ids[at], 0)
                found = found[(found > 0) | np.concatenate([[False], found[:-1] > 0])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.as_py()]), pa.array([len(found)]), pa.array([_packed(found)])], ["shard", "size", "stream"])

    # The numbers grow with the corpus, so they are not for broadcasting at any size.
    return streams.select("shard", "size", "stream").join(numbers.hint("merge"), "shard").select("shard", "size", "stream", "numbers").mapInArrow(
        run, "shard bigint, size bigint, stream binary")


def count_pairs(streams: DataFrame, width: int, ranges: int, min_count: int) -> DataFrame:
    """Pairs of neighbouring numbers that occur ``min_count`` times or more.

    Rows with an ``id`` are frequent pairs with their total, rows with a
    ``shard`` tell a shard the ids of those among its pairs.
    """
    bits = 2 * width

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, size, data in zip(*(column.to_pylist() for column in batch.columns)):
                pairs = _pairs(_unpacked(data, size), width)
                mixed, counts = np.unique(quotient_filter.permute(pairs[pairs > 0], bits), return_counts=True)
                cuts = np.searchsorted(mixed, np.array([(k << bits) // ranges for k in range(ranges)], np.uint64)).tolist() + [len(mixed)]
                parts = [(k, mixed[a:b], counts[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, *_ in parts], pa.int64()), pa.array([shard] * len(parts), pa.int64()),
                     pa.array([quotient_filter.to_bytes(keys, times, bits) for _, keys, times in parts], pa.binary())], ["range", "shard", "filter"])

    def merge(table: pa.Table) -> pa.Table:
        filters = [quotient_filter.from_bytes(data.as_py()) for data in table["filter"]]
        keys, counts = quotient_filter.merge(filters)
        frequent = counts >= min_count
        keys, counts = keys[frequent], counts[frequent]
        # Ranges hold about equally many keys, so ids taken in turns leave few gaps.
        ids = np.arange(len(keys)) * ranges + table["range"][0].as_py() + 1
        plain = quotient_filter.restore(keys, bits)
        rows = [{"id": i, "first": pair >> width, "second": pair & ((1 << width) - 1), "a": a} for i, pair, a in zip(ids.tolist(), plain.tolist(), counts.tolist())]
        plain = plain.view(np.int64)
        for shard, (held, _) in zip(table["shard"].to_pylist(), filters):
            known = np.flatnonzero(np.isin(keys, held, assume_unique=True))
            if len(known):
                rows.append({"shard": shard, "numbers": [{"key": key, "id": i} for key, i in zip(plain[known].tolist(), ids[known].tolist())]})
        return pa.Table.from_pylist(rows, pa.schema([
            ("shard", pa.int64()), ("numbers", pa.list_(pa.struct([("key", pa.int64()), ("id", pa.int64())]))),
            ("id", pa.int64()), ("first", pa.int64()), ("second", pa.int64()), ("a", pa.int64())]))

    filters = streams.select("shard", "size", "stream").mapInArrow(build, "range bigint, shard bigint, filter binary")
    return filters.groupBy("range").applyInArrow(merge, f"shard bigint, numbers {NUMBERS}, id bigint, first bigint, second bigint, a bigint")


def _width(phrases: DataFrame) -> int:
    """Bits that the phrases' ids need; 0 without any."""
    width = int(phrases.agg(F.max("id")).first()[0] or 0).bit_length()
    if width > 32:
        raise ValueError("more than 2**32 frequent phrases of one length: raise min_count")
    return width


def collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, cover_percent: int = 100,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how far their count exceeds that of a chance meeting.

    A phrase of two or more words with count ``a`` is cut into two parts, with
    counts ``l`` and ``r``; of all cuts the one with the lowest score
    ``1000 * a * n / (l * r)`` counts, where ``n`` is the language's number of
    words. Phrases inside a longer one that is as frequent (``cover_percent``)
    are left out. Counts cover all texts and are exact, repeated rows count
    again. A null text is empty, a null language is ``und``; an empty table
    gives an empty result. Other columns are ignored.
    """
    shards = written(word_streams(docs, text_col, lang_col), "word-streams")
    words = shards.select("shard", F.explode("words").alias("w")).select("shard", "w.*")
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    ranges = (sizes.agg(F.sum("n")).first()[0] or 0) // RANGE_WORDS + 1

    # Rows of one word share a bucket: one shuffle gives its total, its number and the shards that hold it.
    bucket = F.pmod(F.xxhash64("lang", "word"), F.lit(ranges))
    total = F.sum("times").over(Window.partitionBy("bucket", "lang", "word"))
    place = F.dense_rank().over(Window.partitionBy("bucket").orderBy("lang", "word")) - 1
    frequent = words.withColumn("bucket", bucket).repartition("bucket").withColumn("a", total).where(F.col("a") >= min_count)
    frequent = written(frequent.withColumn("id", place * F.lit(ranges) + F.col("bucket") + 1), "frequent-words")
    phrases = frequent.groupBy("id").agg(*(F.first(name).alias(name) for name in ("lang", "word", "a"))).select(
        "id", "lang", F.array("word").alias("words"), "a", F.array("a").alias("heads"), F.array("a").alias("tails"))
    numbers = frequent.groupBy("shard").agg(F.collect_list(F.struct("key", "id")).alias("numbers"))
    streams, width, found = shards, None, []
    for _ in range(2, longest + 1):
        next_width = _width(phrases)
        if not next_width:
            break
        streams = written(renumber(streams, numbers, width), "phrase-streams")
        width = next_width
        counted = written(count_pairs(streams, width, ranges, min_count), "phrase-counts")
        pairs = counted.where("id is not null").select("id", "first", "second", "a")
        numbers = counted.where("shard is not null").groupBy("shard").agg(F.flatten(F.collect_list("numbers")).alias("numbers"))

        longer = pairs.select(F.explode(F.array_distinct(F.array("first", "second"))).alias("id"), "a").groupBy("id").agg(F.max("a").alias("longer"))
        found.append(phrases.join(longer, "id", "left").where(F.coalesce(100 * F.col("longer") < cover_percent * F.col("a"), F.lit(True))).drop("longer"))
        first = phrases.select(F.col("id").alias("first"), "lang", F.col("words").alias("head"), "heads")
        second = phrases.select(F.col("id").alias("second"), F.element_at("words", -1).alias("word"), "tails")
        phrases = written(pairs.join(first, "first").join(second, "second").select(
            "id", "lang", F.array_append("head", F.col("word")).alias("words"), "a", F.array_append("heads", F.col("a")).alias("heads"),
            F.array_append("tails", F.col("a")).alias("tails")), "phrases")
    found.append(phrases)

    kept = found[0]
    for more in found[1:]:
        kept = kept.unionByName(more)
    score = ("cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0)) div "
             "(cast(heads[k - 1] as decimal(19, 0)) * cast(tails[size(words) - k - 1] as decimal(19, 0)))")
    lowest = F.expr(f"array_min(transform(sequence(1, size(words) - 1), k -> struct({score} as score, k as k, heads[k - 1] as l, tails[size(words) - k - 1] as r)))")
    scored = kept.where("size(words) > 1").join(sizes, "lang").withColumn("cut", lowest).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
