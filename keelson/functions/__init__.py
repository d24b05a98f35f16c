"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from keelson.functions.parsing import (
    blank_to_null,
    parse_bool,
    parse_double,
    parse_int,
    parse_timestamp,
    slack_ts_decimal,
    strip_whitespace,
)
from keelson.functions.text import message_id, snake_case_column, snake_case_name
from keelson.functions.hashing import hmac_sha256_hex, page_label
