"""Hash expressions: request signatures and short page labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHA256_BLOCK = 64


def hmac_sha256_hex(key: bytes, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of ``message`` (text, UTF-8 encoded) under ``key``.

    Built from two nested SHA-256 calls (RFC 2104), so it runs inside whole-stage
    codegen with no Python on the executors. The padded key blocks become plan
    literals.
    """
    if len(key) > _SHA256_BLOCK:
        import hashlib
        key = hashlib.sha256(key).digest()
    padded = key.ljust(_SHA256_BLOCK, b"\0")
    inner_pad = bytes(b ^ 0x36 for b in padded)
    outer_pad = bytes(b ^ 0x5C for b in padded)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer_pad), inner), 256)


def page_label(cursor: Column) -> Column:
    """``'0'`` for no cursor, else the first 12 hex digits of the cursor's SHA-1."""
    return F.when(cursor.isNull(), F.lit("0")).otherwise(F.substring(F.sha1(F.encode(cursor, "UTF-8")), 1, 12))
