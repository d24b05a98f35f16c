"""Fill-in-the-middle examples: a text is cut twice and its middle moved to the end.

The text's units (lines) stand in an indexable skip list. Each link carries how
many units and how many code points it passes, so a walk from the top lane down
turns the rank of a cut into its place in the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = re.compile("<[PSM]>")
RESULT = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class UnitList:
    """An indexable skip list over units of text; every lane joins ``stride`` links of the lane below."""

    def __init__(self, sizes: list[int], stride: int = 8):
        self.stride = stride
        self.lanes = [[(1, size) for size in sizes]]
        while len(self.lanes[-1]) > stride:
            below = self.lanes[-1]
            groups = (below[k:k + stride] for k in range(0, len(below), stride))
            self.lanes.append([(sum(units for units, _ in group), sum(chars for _, chars in group)) for group in groups])

    def code_points_before(self, rank: int) -> int:
        """Code points in the first ``rank`` units."""
        link = passed = chars = 0
        for lane in reversed(self.lanes):
            while link < len(lane) and passed + lane[link][0] <= rank:
                passed += lane[link][0]
                chars += lane[link][1]
                link += 1
            link *= self.stride
        return chars


def transform(doc_id: object, text: str, seed: int, percent: int, spm_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of lines, form, code points of prefix and middle, and the output of one text."""
    lines = text.split("\n")
    sizes = [len(line) + 1 for line in lines[:-1]] + ([len(lines[-1])] if lines[-1] else [])
    n = len(sizes)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or MARK.search(text) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    units = UnitList(sizes)
    first, second = (units.code_points_before(rank) for rank in sorted((h[0] % (n + 1), h[1] % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if h[3] % 100 < spm_percent:
        return n, "spm", len(prefix), len(middle), f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", len(prefix), len(middle), f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, number of lines ``n``, ``form``, sizes of prefix and middle, and ``output``.

    ``percent`` of the texts are transformed, ``spm_percent`` of these with the
    suffix first; both are drawn from a hash of seed and id, so a repeated run
    gives the same. Empty texts and texts that hold a mark stay plain. A null
    text is an empty one, a null id counts as an empty one; repeated rows give
    repeated rows. Other columns are not returned. No shuffle takes place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RESULT.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            # Small steps keep few texts in memory beside the batch.
            for start in range(0, len(batch), 256):
                ids, texts = batch.slice(start, 256).columns
                rows = [transform(i, t or "", seed, percent, spm_percent) for i, t in zip(ids.to_pylist(), texts.to_pylist())]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(column, kind) for column, kind in zip(zip(*rows), types))], ["id", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, {RESULT}").withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    def between(start: str, end: str | None) -> Column:
        after = F.substring_index(output, start, -1)
        return after if end is None else F.substring_index(after, end, 1)

    psm = F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)
