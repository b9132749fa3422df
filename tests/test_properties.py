"""Jobs without reference SQL, checked against brute-force versions."""

import random
import re
import zlib
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from trafficlake.functions import site_key
from trafficlake.operators import incremental
from trafficlake.operators.incremental import day_of
from trafficlake.plans import jobs
from tests.conftest import data_dir

# The host test written the direct way, with nested repetition; fine for
# short strings in Python, which is why Spark uses the flat form.
DIRECT = re.compile(r"[a-zA-Z0-9]+([-.][a-zA-Z0-9]+)*.[a-zA-Z]{2}", re.S)


def model_site_key(site: str) -> str:
    host = site.split("/", 1)[0]
    if DIRECT.match(host):
        parts = host.split(".")
        return ".".join(parts[-2:]) if len(parts) >= 3 else host
    return host


def test_site_key_matches_direct_rule_on_random_text(spark):
    rng = random.Random(7)
    alphabet = "aZk09.-_:/[]é "
    sites = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(4000)]
    df = spark.createDataFrame([(s,) for s in sites], "site string")
    got = {r[0]: r[1] for r in df.select("site", site_key(F.col("site"))).collect()}
    assert {s: model_site_key(s) for s in sites} == got


FACTS = ("date decimal(13,3), ipaddress long, login long, httpstatus long, sizeinbytes long, "
         "site string, method string, mime string, numproxy int")


def test_replay_guard_matches_counter_difference(spark):
    rng = random.Random(3)

    def rows(n):
        return [(Decimal(f"{rng.randint(0, 5)}.000"), rng.choice([1, None]), 1, 1, rng.randint(1, 3), "s",
                 "GET", "-", rng.randint(1, 3)) for _ in range(n)]

    batch_rows, stored_rows = rows(300), rows(200)
    batch = day_of(spark.createDataFrame(batch_rows, FACTS))
    stored = day_of(spark.createDataFrame(stored_rows, FACTS))
    got = Counter(tuple(r)[:9] for r in incremental.replay_guard(batch, stored).collect())
    want = Counter()
    for proxy in {r[8] for r in batch_rows}:
        mine = [r for r in batch_rows if r[8] == proxy]
        first = min(r[0] for r in mine)
        window = Counter(r for r in stored_rows if r[8] == proxy and r[0] >= first)
        want += Counter(mine) - window
    assert got == want


def test_distinct_user_estimates_within_five_percent(spark):
    folder = f"{data_dir()}/sf0.01"
    estimate = {r["site"]: (r["distinct_logins"], r["requests"])
                for r in jobs.approx_distinct_users_per_site(spark, folder).collect()}
    traffic = jobs.tables(spark, folder).read("traffic")
    exact = {r["site"]: (r["n"], r["requests"]) for r in
             traffic.groupBy(site_key(F.col("site")).alias("site"))
             .agg(F.count_distinct("login").alias("n"), F.count("*").alias("requests")).collect()}
    assert set(estimate) == set(exact)
    for site, (n, requests) in exact.items():
        got, got_requests = estimate[site]
        assert got_requests == requests
        assert abs(got - n) <= 0.05 * n


def test_size_quantiles_rank_bounds(spark):
    folder = f"{data_dir()}/sf0.01"
    result = {r["site"]: r for r in jobs.approx_size_quantiles(spark, folder).collect()}
    traffic = jobs.tables(spark, folder).read("traffic")
    sizes = {}
    for r in traffic.select(site_key(F.col("site")).alias("site"), "sizeinbytes").collect():
        sizes.setdefault(r["site"], []).append(r["sizeinbytes"])
    for site, values in sizes.items():
        row = result[site]
        n = len(values)
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])):
            assert sum(1 for x in values if x < v) <= (q + 0.01) * n
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n


def test_crc_audit_matches_zlib(spark):
    folder = f"{data_dir()}/sf0.001"
    hashes = {r["site_key"]: r["crc32"] for r in jobs.site_hash(spark, folder).collect()}
    assert all(zlib.crc32(k.encode("utf-8")) == v for k, v in hashes.items())
    by_crc = {}
    for key, crc in hashes.items():
        by_crc.setdefault(crc, []).append(key)
    want = {crc: sorted(keys) for crc, keys in by_crc.items() if len(keys) > 1}
    got = {r["crc32"]: list(r["keys"]) for r in jobs.crc_collision_audit(spark, folder).collect()}
    assert got == want


def test_crc_audit_finds_a_known_collision(spark):
    from trafficlake.operators.reports import crc_collision_audit
    traffic = spark.createDataFrame([("plumless.com:443",), ("www.buckeroo.com:443",), ("a.test",)], "site string")
    rows = [tuple(r) for r in crc_collision_audit(traffic).collect()]
    assert rows == [(3173140028, ["buckeroo.com:443", "plumless.com:443"], 2)]


def test_run_stats_add_up(spark):
    folder = f"{data_dir()}/sf0.001"
    stats = jobs.run_stats(spark, folder).collect()
    lines = jobs.tables(spark, folder).spark.read.parquet(f"{folder}/access_lines.parquet")
    per_proxy = {r["numproxy"]: r["n"] for r in lines.groupBy("numproxy").agg(F.count("*").alias("n")).collect()}
    assert {r["numproxy"]: r["lines_read"] for r in stats} == per_proxy
    for r in stats:
        assert r["lines_read"] == r["blank"] + r["rejected"] + r["late"] + r["replayed"] + r["added"]
    guarded = jobs.replay_guard(spark, folder).groupBy("numproxy").agg(F.count("*").alias("n")).collect()
    assert {r["numproxy"]: r["added"] for r in stats if r["added"]} == {r["numproxy"]: r["n"] for r in guarded}


# Every Unicode White_Space character, by code point.
WHITE_SPACE = ([chr(c) for c in range(0x09, 0x0E)] + ["\u0020", "\u0085", "\u00a0", "\u1680"]
               + [chr(c) for c in range(0x2000, 0x200B)]
               + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"])


def test_split_fields_matches_white_space_model(spark):
    from trafficlake.functions import split_fields
    rng = random.Random(11)
    # non-separators that look like spaces: information separators, zero-width
    # space, BOM and the Mongolian vowel separator
    alphabet = WHITE_SPACE + ["a", "Z", "9", "'", "\x1c", "\x1f", "\u200b", "\ufeff", "\u180e", "\u00e9"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    pattern = re.compile("[^" + re.escape("".join(WHITE_SPACE)) + "]+")
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [list(r[0]) for r in df.select(split_fields(F.col("value"))).collect()]
    assert got == [pattern.findall(t) for t in texts]


def test_distinct_users_of_many_small_sites_are_within_five_percent(spark):
    from trafficlake.operators.reports import approx_distinct_users_per_site
    # site n has n % 20 users, each with two requests, and one request without a user
    traffic = spark.range(5000).selectExpr(
        "concat('host', id, '/') AS site",
        "explode(transform(sequence(0, 2 * (id % 20)), i -> if(i = 0, null, id * 1000 + (i + 1) div 2))) AS login")
    got = approx_distinct_users_per_site(traffic).selectExpr(
        "cast(substring(site, 5) AS bigint) % 20 AS want", "distinct_logins AS got")
    assert got.where("abs(got - want) > 0.05 * want").count() == 0
    assert got.count() == 5000
