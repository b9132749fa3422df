import zlib

from pyspark.sql import functions as F

from trafficlake.functions import (
    day_floor, escape_quotes, hour_bucket, looks_like_hostname,
    site_hash, site_key, split_fields, strip_final_cr, utc_day,
)

SITE_KEYS = [
    ("www.example.com:443", "example.com:443"),
    ("example.com:443", "example.com:443"),
    ("WWW.Example.COM:443", "Example.COM:443"),
    ("news.example.co.uk:443", "co.uk:443"),
    ("192.0.2.7:443", "192.0.2.7:443"),
    ("[2001:db8::1]:443", "[2001:db8::1]:443"),
    ("http://www.example.com/a", "http:"),
    ("https://example.org/", "https:"),
    ("img.example.net/a.png", "example.net"),
    ("intranet/index", "intranet"),
    ("error:invalid-request", "error:invalid-request"),
    ("_x.example.com", "_x.example.com"),
    ("/path", ""),
    ("a_bc.example.com:443", "example.com:443"),
    ("a_b.c.test:443", "a_b.c.test:443"),
    ("mail.1.2", "1.2"),
    ("xn--bcher-kva.example:443", "xn--bcher-kva.example:443"),
]


def _eval(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_site_keys(spark):
    got = _eval(spark, [s for s, _ in SITE_KEYS], site_key)
    assert got == [k for _, k in SITE_KEYS]


def test_long_hosts_do_not_fail(spark):
    host = "1." * 5000 + "1"
    letters = "a." * 20000 + "com"
    got = _eval(spark, [host, letters], site_key)
    assert got == [host, "a.com"]


def test_hostname_test_ignores_case(spark):
    hosts = ["www.example.com", "WWW.EXAMPLE.COM", "192.0.2.1", "", "[::1]", "_x.a.test", "a..bc.test"]
    got = _eval(spark, hosts, looks_like_hostname)
    assert got == [True, True, False, False, False, False, False]


def test_site_hash_is_unsigned_crc32(spark):
    keys = ["plumless.com:443", "buckeroo.com:443", "пример.рф"]
    got = _eval(spark, keys, site_hash)
    assert got == [zlib.crc32(k.encode("utf-8")) for k in keys]
    assert got[0] == got[1] == 3173140028


def test_time_buckets(spark):
    df = spark.createDataFrame([("1704067199.999",), ("1704067200.000",), ("1704070799.999",)],
                               "d string").select(F.col("d").cast("decimal(13,3)").alias("d"))
    rows = df.select(hour_bucket(F.col("d")), day_floor(F.col("d")), utc_day(F.col("d")).cast("string")).collect()
    assert [tuple(r) for r in rows] == [
        ("2023-12-31-23", 1703980800, "2023-12-31"),
        ("2024-01-01-00", 1704067200, "2024-01-01"),
        ("2024-01-01-00", 1704067200, "2024-01-01"),
    ]


def test_buckets_do_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("1704067200.000",)], "d string").select(F.col("d").cast("decimal(13,3)").alias("d"))
        assert df.select(hour_bucket(F.col("d"))).first()[0] == "2024-01-01-00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_escape_quotes_and_cr(spark):
    values = ["it's \"x\"", "a&quotb", "%27’", "x\r", "x\r\r", "a\rb"]
    assert _eval(spark, values, escape_quotes) == [
        "it&quots &quotx&quot", "a&quotb", "%27’", "x\r", "x\r\r", "a\rb"]
    assert _eval(spark, values, strip_final_cr) == [
        "it's \"x\"", "a&quotb", "%27’", "x", "x\r", "a\rb"]


def test_split_fields_on_unicode_white_space(spark):
    values = ["  a\tb c  d e\r", "", "   \t ", "one"]
    assert _eval(spark, values, split_fields) == [["a", "b", "c", "d", "e"], [], [], ["one"]]
