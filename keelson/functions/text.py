"""Naming and identity helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_CAPITAL_NOT_FIRST = re.compile(r"(?<=.)([A-Z])")


def snake_case_name(name: str) -> str:
    """CamelCase header name to snake_case: underscore before every non-leading capital, then lower case."""
    return _CAPITAL_NOT_FIRST.sub(r"_\1", name).lower()


def snake_case_column(c: Column) -> Column:
    """The same rule as :func:`snake_case_name`, as a column expression over header text."""
    return F.lower(F.regexp_replace(c, r"(?<=.)([A-Z])", "_$1"))


def message_id(channel: Column, ts: Column) -> Column:
    """Chat message identity ``channel:ts``; NULL when either part is NULL."""
    return F.concat(channel, F.lit(":"), ts)
