"""Bulk CSV result-page scan: one row per CSV record of each captured page.

Each page repeats the header line. Fields follow RFC 4180: quoted fields may
hold commas, doubled quotes and line breaks. Pages are split by Spark's own text
functions, so that executors start no Python for them, however much there is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

from keelson.catalog import SALESFORCE_HEADER_ALIASES
from keelson.functions import snake_case_column
from keelson.sources.crm_pages import page_print

BULK_LINEAGE = ["organisation_id", "object_name", "load_id", "page_no", "fetched_at"]


# Fields held in Python at a time.
FIELDS_AT_ONCE = 50_000


def _make_split_udf():
    """Build a page-splitting UDF that follows Python's csv module.

    It states the rules which `split_csv_page` keeps to; scans do not use it. As a
    closure it reaches executors by value, which need only the standard library and Arrow.
    """
    import csv
    import io

    at_once, pages_type = FIELDS_AT_ONCE, pa.list_(pa.list_(pa.string()))

    def split_page(text):
        if text is None:
            return None
        csv.field_size_limit(max(len(text), 131_072))  # a field can be as long as its page
        rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        if not rows:
            return []
        width = len(rows[0])
        # Records are padded or cut to the header's width: short rows leave fields missing.
        return [rows[0]] + [(row + [None] * (width - len(row)))[:width] for row in rows[1:]]

    def split_csv_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Split each CSV page into records; element 0 is the header.

        Results are handed on as soon as they hold many fields, so memory
        depends neither on the number of pages nor on how many arrive at once.
        """
        for texts in batches:
            pages, fields = [], 0
            for text in texts:
                page = split_page(text.as_py())
                pages.append(page)
                fields += len(page) * len(page[0]) if page else 0
                if fields >= at_once:
                    yield pa.array(pages, pages_type)
                    pages, fields = [], 0
            if pages:
                yield pa.array(pages, pages_type)

    return arrow_udf(split_csv_pages, ArrayType(ArrayType(StringType())))


# A quote opens a quoted field only at the field's start; what follows the closing quote belongs to the field as it is.
# Possessive repeats (`*+`) keep Java from going back, and so from deep recursion on long fields.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)(?:"([^,\r\n]*+))?+'
_FIELD = rf'(?:{_QUOTED}|(?!")[^,\r\n]*+)'
_RECORD = rf"((?:{_FIELD},)*+{_FIELD})(?:\r\n?|\n|\z)"


def _fields(record):
    """The fields of one CSV record, without their quotes."""
    quoted, pattern = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), F.lit(1)), _QUOTED
    plain = F.transform(quoted, lambda f: F.when(f.startswith('"'), F.concat(
        F.replace(F.regexp_extract(f, pattern, 1), F.lit('""'), F.lit('"')), F.regexp_extract(f, pattern, 2))).otherwise(f))
    return F.when(F.contains(record, F.lit('"')), plain).otherwise(F.split(record, ","))


def split_csv_page(text_col):
    """Column of records (``array<array<string>>``, header first) for a column of CSV page text.

    Blank lines are no records. Records are padded or cut to the header's width:
    short rows leave fields missing.
    """
    def to_width(fields, n):
        missing = F.array_repeat(F.lit(None).cast("string"), n)
        return F.when(F.size(fields) == n, fields).otherwise(F.slice(F.concat(fields, missing), 1, n))

    lines = F.filter(F.regexp_extract_all(text_col, F.lit(_RECORD), F.lit(1)), lambda line: line != "")
    # The records are named by a lambda, so that they are split once and not again for the header's width.
    return F.transform(F.array(F.transform(lines, _fields)), lambda page: F.transform(page, lambda fields: to_width(fields, F.size(page[0]))))[0]


def bulk_page_records(pages: DataFrame) -> DataFrame:
    """Explode bulk CSV pages into one row per record.

    Output: the page lineage, ``position`` (1-based record number after the
    header), ``header`` (snake_case column names) and ``fields`` (record values,
    aligned with ``header``).
    """
    lineage = [*BULK_LINEAGE, *page_print(pages)]
    split = pages.select(*lineage, split_csv_page(F.col("csv_text")).alias("records"))
    header = F.transform(F.try_element_at(F.col("records"), F.lit(1)), _header_to_column)
    body = F.slice(F.col("records"), 2, F.greatest(F.coalesce(F.size("records"), F.lit(0)) - 1, F.lit(0)))
    # The header is worked out before the explode, so once for a page and not for each of its records.
    paged = split.select(*lineage, header.alias("header"), body.alias("body"))
    # Filtering after an outer explode (on its output) keeps the parse from being pushed into a
    # filter below it, so each page is parsed once.
    exploded = paged.select(*lineage, "header", F.posexplode_outer("body").alias("pos", "fields")).filter(F.col("pos").isNotNull())
    return exploded.select(*lineage, (F.col("pos") + 1).alias("position"), "header", "fields")


def _header_to_column(h):
    snake = snake_case_column(h)
    out = snake
    for source, target in SALESFORCE_HEADER_ALIASES.items():
        out = F.when(snake == source, F.lit(target)).otherwise(out)
    return out


def field_value(column: str):
    """The text of one named field of a record (NULL when the page has no such column)."""
    idx = F.array_position(F.col("header"), F.lit(column)).cast("int")
    return F.when(idx > 0, F.try_element_at(F.col("fields"), idx))
