"""Column parsers against hand-built odd values."""

import datetime as dt

from pyspark.sql import functions as F

from keelson.functions import (
    hmac_sha256_hex, page_label, parse_bool, parse_double, parse_int, parse_timestamp, slack_ts_decimal,
    snake_case_name)


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_double(spark):
    values = ["12.5", " 7 ", "1e3", ".5", "abc", "", "1,200.00", None, "-3.", "nan"]
    assert _eval(spark, values, parse_double) == [12.5, 7.0, 1000.0, 0.5, None, None, None, None, -3.0, None]


def test_parse_int_truncates_and_bounds(spark):
    values = ["12.9", "-12.9", "n/a", "1,200", "2147483648", "-2147483648", "7"]
    assert _eval(spark, values, parse_int) == [12, -12, None, None, None, -2147483648, 7]


def test_parse_bool(spark):
    values = ["TRUE", "Yes", " 1 ", "\ttrue\t", "no", "abc", "n", "", None, "  "]
    assert _eval(spark, values, parse_bool) == [True, True, True, True, False, False, False, None, None, False]


def test_parse_timestamp(spark):
    values = ["2025-04-24T03:40:29.157Z", "2025-04-24T03:40:29.157+02:00", "2026-03-04T05:06:07.000+0000",
              "1745465229157", "2025-04-24T03:40:29.157999Z", "not a time", "", None, "2026-03-04"]
    got = _eval(spark, values, parse_timestamp)
    assert got == [
        dt.datetime(2025, 4, 24, 3, 40, 29, 157000), dt.datetime(2025, 4, 24, 1, 40, 29, 157000),
        dt.datetime(2026, 3, 4, 5, 6, 7), dt.datetime(2025, 4, 24, 3, 27, 9, 157000),
        dt.datetime(2025, 4, 24, 3, 40, 29, 157000), None, None, None, dt.datetime(2026, 3, 4)]


def test_slack_ts_orders_numerically(spark):
    got = _eval(spark, ["99999999999.000000", "1700000000.5", "x"], slack_ts_decimal)
    assert [str(x) if x is not None else None for x in got] == ["99999999999.000000", "1700000000.500000", None]


def test_snake_case():
    assert snake_case_name("AnnualRevenue") == "annual_revenue"
    assert snake_case_name("Id") == "id"
    assert snake_case_name("IsActive") == "is_active"


def test_hmac_matches_python(spark):
    import hashlib
    import hmac
    key = b"made-up test key"  # made up for the test
    msgs = ["v0:1:{}", "v0:1778155804:{\"text\":\"héllo ☃\"}", ""]
    got = _eval(spark, msgs, lambda c: hmac_sha256_hex(key, c))
    assert got == [hmac.new(key, m.encode(), hashlib.sha256).hexdigest() for m in msgs]


def test_page_label(spark):
    import hashlib
    got = _eval(spark, [None, "abc"], page_label)
    assert got == ["0", hashlib.sha1(b"abc").hexdigest()[:12]]
