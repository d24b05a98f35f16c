"""Token ids of a corpus as flat binary files with 64-bit offsets, and their reader.

A data set is a folder of shards in document order. A shard has three files:
``.bin`` holds the ids of its documents one after the other as unsigned integers,
``.off`` the position of each document's first id in the whole data set, and
``.ids`` the document ids, both as signed 64-bit integers. Shards are written in
parallel with positions that start at 0; the number of ids in all earlier shards
is added when the offsets are read, and is kept in the manifest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.files import attempt_name, locate
from keelson.llm.pieces import encoder, id_dtype

SHARD = "shard int, name string, dtype string, n_docs bigint, n_null_ids bigint, n_tokens bigint"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, append ``end_id`` to each and write shards in ascending order of the ids.

    Returns the manifest, one row per shard with its ``base`` (ids in all
    earlier shards), which also lies in ``folder``/manifest. A null text is
    empty and still has its end id. Documents with a null id come first; rows
    with equal ids all stay, in order of their texts. An empty table gives an
    empty manifest. Files of failed task attempts are not in the manifest.
    """
    dtype = id_dtype(tokenizer_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        coder = encoder(tokenizer_file, dtype)
        end = np.array([end_id], coder.dtype).tobytes()
        store, path = locate(folder)
        store.create_dir(path, recursive=True)
        name = attempt_name("tokens")
        n_docs = n_null = n_tokens = 0
        with store.open_output_stream(f"{path}/{name}.bin") as ids_out, store.open_output_stream(f"{path}/{name}.off") as offsets_out, \
                store.open_output_stream(f"{path}/{name}.ids") as docs_out:
            for batch in _chain(first, batches):
                lengths = []
                for text in batch.column(1).to_pylist():
                    ids = coder.encode(text) + end
                    ids_out.write(ids)
                    lengths.append(len(ids) // coder.dtype.itemsize)
                ends = n_tokens + np.cumsum(lengths, dtype="<i8")
                offsets_out.write((ends - lengths).astype("<i8").tobytes())
                docs_out.write(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                n_docs, n_null, n_tokens = n_docs + batch.num_rows, n_null + batch.column(0).null_count, int(ends[-1])
        yield pa.RecordBatch.from_pylist([{"shard": TaskContext.get().partitionId(), "name": name, "dtype": dtype, "n_docs": n_docs,
                                           "n_null_ids": n_null, "n_tokens": n_tokens}],
                                         pa.schema([("shard", pa.int32()), ("name", pa.string()), ("dtype", pa.string()),
                                                    ("n_docs", pa.int64()), ("n_null_ids", pa.int64()), ("n_tokens", pa.int64())]))

    spark = docs.sparkSession
    ordered = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    # One small row per shard reaches the driver, as when any writer commits its files.
    shards = sorted(ordered.mapInArrow(write, SHARD).collect(), key=lambda s: s.shard)
    bases = accumulate((s.n_tokens for s in shards), initial=0)
    manifest = spark.createDataFrame([(*s, base) for s, base in zip(shards, bases)], f"{SHARD}, base bigint")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from (b for b in rest if b.num_rows)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a data set: ``doc_id, start, n_tokens, ids_crc32``, read from memory-mapped shards.

    ``start`` counts the ids of all documents before it; the checksum is of the
    ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = locate(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            ids, offsets, docs = (_mapped(store, f"{path}/{shard['name']}.{kind}", dtype)
                                  for kind, dtype in (("bin", shard["dtype"]), ("off", "<i8"), ("ids", "<i8")))
            ends = np.append(offsets[1:], shard["n_tokens"])
            for at in range(0, len(offsets), 10_000):
                cut = slice(at, at + 10_000)
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[cut].tolist(), ends[cut].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[cut], pa.int64(), mask=np.arange(at, at + len(sums)) < shard["n_null_ids"]),
                     pa.array(offsets[cut] + shard["base"], pa.int64()), pa.array(ends[cut] - offsets[cut], pa.int64()),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    # Shards are about equal in size, so dealing them out by number keeps tasks even.
    return (manifest.repartition(F.col("shard"))
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def _mapped(store, path: str, dtype: str) -> np.ndarray:
    """A file as an array: memory-mapped where the file system is a mounted one, else read."""
    if store.type_name == "local":
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)
