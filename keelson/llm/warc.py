"""Web archives with a merged capture index.

Pages are written in parallel to WARC files, one gzip member per record. Next to
each file lies a run: its index entries sorted by URL key and capture time. The
runs are merged by key ranges with a loser tree, which gives one globally
ordered index, the capture history of every URL.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.files import attempt_name, locate

ENTRY = "url_key string, captured_at string, page_id bigint, url string, file string, offset bigint, length bigint"
Entry = tuple


def url_key(url: str | None) -> str:
    """Sortable form of a URL: host parts reversed, then port, path and query; scheme, ``www.`` and fragment are left out."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return url.strip().lower()
    query = "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){parts.path or '/'}{query}".lower()


def merge_runs(runs: list[Iterable[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs with a loser tree: each step replays one path from a leaf to the root."""
    if not runs:
        return
    sources, n = [iter(run) for run in runs], len(runs)
    # Runs that have ended, and the place holder -1 while the tree fills, lose and win against all others.
    heads = [next(source, None) for source in sources]
    losers = [-1] * n

    def beats(a: int, b: int) -> bool:
        if a < 0 or b < 0:
            return a < 0
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and heads[a] is not None
        return (heads[a], a) < (heads[b], b)

    def replay(run: int) -> None:
        node = (run + n) // 2
        while node:
            if beats(losers[node], run):
                run, losers[node] = losers[node], run
            node //= 2
        losers[0] = run

    for run in reversed(range(n)):
        replay(run)
    while heads[losers[0]] is not None:
        run = losers[0]
        yield heads[run]
        heads[run] = next(sources[run], None)
        replay(run)


def _record(kind: str, headers: dict[str, str | int | None], body: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    text = f"WARC/1.1\r\nWARC-Type: {kind}\r\n{lines}Content-Length: {len(body)}\r\n\r\n".encode()
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(text + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 1000) -> DataFrame:
    """Write a record for each row of ``page_id, url, html, captured_at`` and return the runs ``run, rows, samples``.

    Of pages with the same payload of at least ``least_revisit_bytes`` bytes the
    one with the largest id is stored; the others become revisit records that
    name it. Smaller payloads are always stored. A null html is an empty
    payload, a null URL has an empty key and sorts first. Rows that repeat a
    stored page are stored too; a page without an id is stored unless an equal
    page has one.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("bigint"), F.regexp_replace(F.col("url").cast("string"), "[\\r\\n]", "").alias("url"),
                         F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"), payload.alias("html"),
                         F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    # Partial sums leave one row per payload and task before the shuffle; pages are only joined to payloads that repeat.
    repeated = (pages.where(F.col("size") >= least_revisit_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    pages = pages.join(repeated, "digest", "left").select("page_id", "url", "captured_at", "html", "digest", "stored_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        store, path = locate(folder)
        store.create_dir(path, recursive=True)
        name, entries, at = attempt_name("pages"), [], 0
        with store.open_output_stream(f"{path}/{name}.warc.gz", compression=None) as out:
            while batch is not None:
                for page in batch.to_pylist():
                    body, stored = page["html"].encode(), page["stored_id"]
                    revisit = stored is not None and stored != page["page_id"]
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
                    record = _record("revisit" if revisit else "response", {
                        "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": page["captured_at"], "WARC-Target-URI": page["url"],
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                        "WARC-Refers-To": f"<urn:page:{stored}>" if revisit else None, "WARC-Payload-Digest": f"sha1:{page['digest']}",
                        "Content-Type": "application/http; msgtype=response"}, http + (b"" if revisit else body))
                    out.write(record)
                    entries.append((url_key(page["url"]), page["captured_at"] or "", page["page_id"], page["url"], f"{name}.warc.gz", at, len(record)))
                    at += len(record)
                batch = next(batches, None)
        entries.sort(key=_order)
        with store.open_output_stream(f"{path}/{name}.cdxj") as out:
            starts, at = [], 0
            for entry in entries:
                line = json.dumps(entry).encode() + b"\n"
                starts.append(at)
                at += out.write(line)
        # A sparse index of the run: every so many entries their order key and position.
        marks = [*range(0, len(entries), 256)]
        yield pa.RecordBatch.from_pylist([{"run": f"{name}.cdxj", "rows": len(entries), "bytes": at,
                                           "keys": [json.dumps(_order(entries[k])) for k in marks], "starts": [starts[k] for k in marks]}],
                                         pa.schema([("run", pa.string()), ("rows", pa.int64()), ("bytes", pa.int64()),
                                                    ("keys", pa.list_(pa.string())), ("starts", pa.list_(pa.int64()))]))

    runs = pages.mapInArrow(write, "run string, rows bigint, bytes bigint, keys array<string>, starts array<bigint>")
    runs.write.parquet(f"{folder}/runs")
    return pages.sparkSession.read.schema(runs.schema).parquet(f"{folder}/runs")


def _order(entry: Entry) -> list:
    """URL key, capture time, then page id (none first), file and position, so that no two entries tie."""
    key, captured_at, page_id, _, file, at, _ = entry
    return [key, captured_at, page_id is not None, page_id or 0, file, at]


def merged_index(spark: SparkSession, folder: str, rows_per_range: int = 200_000) -> DataFrame:
    """One globally ordered index of all runs in ``folder``: ``range_no`` ascending, ordered within each range.

    Key ranges hold about ``rows_per_range`` entries each. Their limits may fall
    between two captures of one URL, so a URL with very many captures is split.
    """
    runs = spark.read.parquet(f"{folder}/runs")
    marks = runs.select(F.explode("keys").alias("key"))
    n_ranges = max(1, -(-(runs.agg(F.sum("rows")).first()[0] or 0) // rows_per_range))
    # About 20 keys for each range are enough to choose even limits; which ones are chosen does not change the order.
    sampled = marks.sample(min(1.0, 20 * n_ranges / max(1, marks.count())), 1) if n_ranges > 1 else marks.limit(0)
    parsed = sorted(json.loads(r.key) for r in sampled.collect())
    limits = [parsed[len(parsed) * k // n_ranges] for k in range(1, n_ranges)] if parsed else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of each run that hold entries of each range."""
        for run in (row for batch in batches for row in batch.to_pylist()):
            keys, starts = [json.loads(k) for k in run["keys"]], [*run["starts"], run["bytes"]]
            firsts = [0, *(max(0, bisect_left(keys, limit) - 1) for limit in limits)]
            lasts = [*(bisect_left(keys, limit) for limit in limits), len(keys)]
            parts = [(k, run["run"], starts[a], starts[b]) for k, (a, b) in enumerate(zip(firsts, lasts)) if b > a]
            yield pa.RecordBatch.from_pylist([dict(zip(("range_no", "run", "first_byte", "end_byte"), part)) for part in parts],
                                             pa.schema([("range_no", pa.int32()), ("run", pa.string()), ("first_byte", pa.int64()), ("end_byte", pa.int64())]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = locate(folder)
        parts = (row for batch in batches for row in batch.to_pylist())
        for range_no, group in groupby(parts, key=lambda part: part["range_no"]):
            low = limits[range_no - 1] if range_no else None
            high = limits[range_no] if range_no < len(limits) else None
            merged = merge_runs([_run_part(store, f"{path}/{part['run']}", part, low, high) for part in group])
            while rows := [(range_no, *entry) for _, entry in islice(merged, 10_000)]:
                yield _batch(rows)

    return (runs.mapInArrow(cut, "range_no int, run string, first_byte bigint, end_byte bigint")
            .repartition(n_ranges, "range_no").sortWithinPartitions("range_no", "run").mapInArrow(merge, f"range_no int, {ENTRY}"))


def _run_part(store, path: str, part: dict, low: list | None, high: list | None) -> Iterator[tuple[list, Entry]]:
    """Entries of a run from ``low`` up to, not including, ``high``."""
    with store.open_input_file(path) as file:
        lines = file.read_at(part["end_byte"] - part["first_byte"], part["first_byte"]).splitlines()
    for line in lines:
        entry = tuple(json.loads(line))
        order = _order(entry)
        if (low is None or order >= low) and (high is None or order < high):
            yield order, entry


def _batch(rows: list[Entry]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    names = ["range_no", "url_key", "captured_at", "page_id", "url", "file", "offset", "length"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


RECORD = "page_id bigint, url_key string, captured_at string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the record of every index entry; payload sizes and digests of stored pages are computed from what was read.

    A revisit record has the digest that it declares and the size that the HTTP
    header in it gives.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = locate(folder)
        name, file = None, None
        for batch in batches:
            rows = []
            for entry in batch.to_pylist():
                if entry["file"] != name:
                    if file:
                        file.close()
                    name, file = entry["file"], store.open_input_file(f"{path}/{entry['file']}")
                record = zlib.decompress(file.read_at(entry["length"], entry["offset"]), 31)
                head, _, rest = record.partition(b"\r\n\r\n")
                warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
                stored = warc["WARC-Type"] == "response"
                declared = int(http.rpartition(b"Content-Length: ")[2])
                rows.append({"page_id": entry["page_id"], "url_key": entry["url_key"], "captured_at": entry["captured_at"],
                             "payload_bytes": len(payload) if stored else declared,
                             "payload_digest": hashlib.sha1(payload).hexdigest() if stored else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                             "record_type": warc["WARC-Type"],
                             "refers_to": None if stored else int(warc["WARC-Refers-To"].removeprefix("<urn:page:").removesuffix(">"))})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("url_key", pa.string()), ("captured_at", pa.string()), ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]))

    # Entries of one archive lie together and in order, so each file is read once from start to end.
    return index.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)
